SELECT
    person AS customer_unique_id,
    count(DISTINCT customer_id) AS accounts,
    count(DISTINCT order_id) AS total_orders,
    ifnull(sum(total_order_value), 0)::DECIMAL(20, 2) AS lifetime_value,
    min(order_purchase_timestamp) AS first_order_date,
    max(order_purchase_timestamp) AS last_order_date,
    ['No Orders', 'One-Time', 'Repeat', 'Repeat', 'Loyal'][least(total_orders, 4) + 1] AS customer_segment
FROM account_owners LEFT JOIN slv_orders_enriched USING (customer_id)
GROUP BY 1
