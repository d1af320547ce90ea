SELECT delivery_bucket, avg(delivery_days) AS average_delivery_days, avg(review_score) AS average_review_score
FROM timed_deliveries
GROUP BY 1
