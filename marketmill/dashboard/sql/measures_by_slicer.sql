SELECT
    slicer, slicer_value,
    sum(price)::DECIMAL(20, 2) AS total_revenue,
    sum(freight_value)::DECIMAL(20, 2) AS total_freight,
    sum(total_item_value)::DECIMAL(20, 2) AS total_order_value,
    ifnull(sum(price) / count(DISTINCT order_id), 0) AS average_order_value,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_items_sold,
    count(DISTINCT customer_key) AS total_customers,
    avg(delivery_days) AS average_delivery_days,
    count(DISTINCT order_id) FILTER (is_delivered_on_time) / total_orders AS on_time_delivery_rate,
    avg(review_score) AS average_review_score,
    avg(review_score) FILTER (NOT is_delivered_on_time) AS late_delivery_avg_review,
    avg(review_score) FILTER (is_delivered_on_time) AS on_time_delivery_avg_review
FROM (
    SELECT
        *,
        unnest([
            'all', 'year', 'quarter', 'year_month',
            'product_category', 'customer_segment', 'seller_tier', 'seller_state'
        ]) AS slicer,
        unnest([
            'all', year::TEXT, quarter::TEXT, year_month,
            product_category, customer_segment, seller_tier, seller_state
        ]) AS slicer_value
    FROM star_rows
)
GROUP BY 1, 2
