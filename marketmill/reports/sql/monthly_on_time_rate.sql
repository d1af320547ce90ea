SELECT
    year_month,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) FILTER (is_delivered_on_time) AS on_time_orders,
    (round(10000 * on_time_orders / total_orders) / 100)::DECIMAL(5, 2) AS on_time_rate_pct
FROM gld_fact_orders JOIN gld_dim_date USING (date_key)
WHERE order_status = 'delivered'
GROUP BY 1
