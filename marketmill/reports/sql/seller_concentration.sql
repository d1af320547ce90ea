SELECT
    decile,
    count(*) AS sellers,
    sum(revenue)::DECIMAL(20, 2) AS total_revenue,
    sum(revenue) / nullif(sum(sum(revenue)) OVER (), 0) AS revenue_share,
    sum(sum(revenue)) OVER (ORDER BY decile) / nullif(sum(sum(revenue)) OVER (), 0) AS cumulative_share
FROM (
    SELECT revenue, (ntile(10) OVER (ORDER BY revenue DESC, seller_key))::INTEGER AS decile
    FROM (SELECT DISTINCT seller_key, total_revenue AS revenue FROM gld_dim_sellers WHERE total_orders > 0)
)
GROUP BY 1
