SELECT
    delivery_bucket,
    count(DISTINCT order_id) AS total_orders,
    (round(100 * sum(review_score) / count(*)) / 100)::DECIMAL(3, 2) AS avg_review_score,
    TRY_CAST(round(10 * sum(delivery_days) / count(*)) / 10 AS DECIMAL(5, 1)) AS avg_delivery_days
FROM timed_deliveries
WHERE order_status = 'delivered' AND review_score IS NOT NULL
GROUP BY ALL
