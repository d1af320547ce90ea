SELECT
    year, month, month_name,
    count(DISTINCT order_id) AS total_orders,
    sum(price)::DECIMAL(20, 2) AS total_revenue,
    (round(100 * sum(price) / count(price)) / 100)::DECIMAL(10, 2) AS avg_item_price
FROM gld_fact_orders JOIN gld_dim_date USING (date_key)
GROUP BY ALL
