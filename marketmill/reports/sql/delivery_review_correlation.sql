SELECT
    count(*) AS observations,
    avg(days) AS avg_delivery_days,
    avg(score) AS avg_review_score,
    CASE WHEN min(days) < max(days) AND min(score) < max(score) THEN corr(days, score) END AS correlation
FROM (SELECT DISTINCT order_id, delivery_days AS days, review_score AS score FROM gld_fact_orders)
WHERE days IS NOT NULL AND score IS NOT NULL
