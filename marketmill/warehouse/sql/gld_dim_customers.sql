SELECT
    customer_id AS customer_key, account.* EXCLUDE (customer_zip), customer_zip, lifetime.*,
    ['No Orders', 'One-Time', 'Repeat', 'Repeat', 'Loyal'][least(total_orders, 4) + 1] AS customer_segment
FROM brz_customers account, LATERAL (
    SELECT
        count(DISTINCT order_id) AS total_orders,
        ifnull(sum(total_order_value), 0)::DECIMAL(20, 2) AS lifetime_value,
        TRY_CAST(ifnull(round(100 * sum(total_order_value) / count(*)), 0) / 100 AS DECIMAL(10, 2)) AS avg_order_value,
        min(order_purchase_timestamp) AS first_order_date,
        max(order_purchase_timestamp) AS last_order_date,
        (round(100 * sum(avg_review_score) / count(avg_review_score)) / 100)::DECIMAL(3, 2) AS avg_review_score
    FROM slv_orders_enriched placed WHERE placed.customer_id = account.customer_id
) lifetime
