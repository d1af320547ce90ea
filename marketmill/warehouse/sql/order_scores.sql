SELECT
    order_id,
    TRY_CAST(round(100 * sum(review_score) / count(review_score)) / 100 AS DECIMAL(3, 2)) AS score,
    count(*) AS reviews
FROM brz_order_reviews
GROUP BY ALL
