SELECT
    customer_state,
    count(DISTINCT order_id) AS total_orders,
    ifnull(sum(price) / total_orders, 0) AS average_order_value,
    avg(delivery_days) AS average_delivery_days,
    count(DISTINCT order_id) FILTER (is_delivered_on_time) / total_orders AS on_time_delivery_rate,
    avg(review_score) AS average_review_score
FROM star_rows
GROUP BY 1
