SELECT
    *,
    total_revenue / nullif(sum(total_revenue) OVER (), 0) AS revenue_share,
    (rank() OVER (ORDER BY total_revenue DESC))::INTEGER AS revenue_rank
FROM (
    SELECT month, count(DISTINCT order_id) AS total_orders, ifnull(sum(price), 0)::DECIMAL(20, 2) AS total_revenue
    FROM gld_fact_orders JOIN gld_dim_date USING (date_key)
    GROUP BY ALL
)
