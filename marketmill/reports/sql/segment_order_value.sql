SELECT
    customer_segment, customer_state,
    count(DISTINCT customer_key) AS customer_count,
    (round(100 * sum(avg_order_value) / count(avg_order_value)) / 100)::DECIMAL(10, 2) AS avg_order_value,
    (round(100 * sum(lifetime_value) / count(*)) / 100)::DECIMAL(20, 2) AS avg_lifetime_value,
    (round(100 * sum(avg_review_score) / count(avg_review_score)) / 100)::DECIMAL(3, 2) AS avg_review
FROM gld_dim_customers
WHERE total_orders > 0
GROUP BY 1, 2
ORDER BY 4 DESC NULLS FIRST, 1, 2
LIMIT 20
