SELECT
    product_category,
    sum(price)::DECIMAL(20, 2) AS total_revenue,
    count(DISTINCT order_id) AS total_orders,
    avg(review_score) AS average_review_score,
    (row_number() OVER (ORDER BY sum(price) DESC NULLS LAST, product_category))::INTEGER AS revenue_position,
    revenue_position <= 10 AS in_top_ten
FROM star_rows
GROUP BY 1
