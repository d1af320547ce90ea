SELECT
    seller_id,
    sum(price)::DECIMAL(20, 2) AS total_revenue,
    avg(review_score) AS average_review_score,
    row_number() OVER (ORDER BY sum(price) DESC NULLS LAST, seller_id) <= 20 AS in_top_twenty
FROM star_rows
GROUP BY 1
