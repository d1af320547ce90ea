SELECT
    product_category,
    (row_number() OVER (category ORDER BY total_revenue DESC, product_key))::INTEGER AS revenue_position,
    product_key, times_ordered, total_revenue,
    total_revenue / nullif(sum(total_revenue) OVER category, 0) AS category_share
FROM (SELECT DISTINCT ON (product_category, product_key) * FROM gld_dim_products WHERE times_ordered > 0)
WINDOW category AS (PARTITION BY product_category)
QUALIFY revenue_position <= 10
