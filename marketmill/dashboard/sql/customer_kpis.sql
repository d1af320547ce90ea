SELECT
    count(DISTINCT customer_key) AS total_customers,
    count(DISTINCT customer_key) FILTER (total_orders > 1) AS repeat_customers,
    (round(10000 * repeat_customers / nullif(total_customers, 0)) / 100)::DECIMAL(5, 2) AS repeat_customer_pct
FROM gld_fact_orders LEFT JOIN gld_dim_customers USING (customer_key)
