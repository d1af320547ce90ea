WITH scored AS (FROM gld_fact_orders WHERE review_score IS NOT NULL),
late AS (SELECT DISTINCT order_id, review_score FROM scored WHERE delivery_vs_estimate_days <= -10),
on_time AS (SELECT DISTINCT order_id, review_score FROM scored WHERE is_delivered_on_time)
SELECT *, late_avg_review / nullif(on_time_avg_review, 0) AS score_ratio
FROM (
    SELECT
        (SELECT count(*) FROM late) AS late_orders,
        (SELECT count(*) FROM on_time) AS on_time_orders,
        (SELECT avg(review_score) FROM late) AS late_avg_review,
        (SELECT avg(review_score) FROM on_time) AS on_time_avg_review
)
