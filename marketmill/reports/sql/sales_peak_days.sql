WITH daily AS (
    SELECT order_date, count(DISTINCT order_id) AS total_orders, ifnull(sum(price), 0)::DECIMAL(20, 2) AS revenue
    FROM gld_dim_date LEFT JOIN gld_fact_orders USING (date_key)
    GROUP BY ALL
)
SELECT today.*, before / 28 AS baseline_revenue, (before > 0 AND revenue * 14 >= before) IS TRUE AS is_peak
FROM daily today, LATERAL (
    SELECT CASE WHEN count(*) = 28 THEN sum(past.revenue) END AS before
    FROM daily past WHERE today.order_date - past.order_date BETWEEN 1 AND 28
)
