SELECT
    product_category,
    count(DISTINCT order_id) AS total_orders,
    sum(price)::DECIMAL(20, 2) AS total_revenue,
    (round(100 * sum(price) / count(price)) / 100)::DECIMAL(10, 2) AS avg_price,
    (round(100 * sum(review_score) / count(review_score)) / 100)::DECIMAL(3, 2) AS avg_review
FROM gld_fact_orders JOIN gld_dim_products USING (product_key)
GROUP BY ALL
ORDER BY 3 DESC NULLS FIRST, 1
LIMIT 15
