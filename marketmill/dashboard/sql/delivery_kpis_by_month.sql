SELECT
    if(grouping(calendar.year_month) = 1, 'all', calendar.year_month) AS year_month,
    count(DISTINCT order_id) FILTER (is_delivered_on_time) AS on_time_orders,
    count(DISTINCT order_id) FILTER (NOT is_delivered_on_time) AS late_orders,
    on_time_orders / count(DISTINCT order_id) AS on_time_delivery_rate,
    avg(delivery_days) AS average_delivery_days,
    avg(review_score) FILTER (NOT is_delivered_on_time) AS late_delivery_avg_review,
    avg(review_score) FILTER (is_delivered_on_time) AS on_time_delivery_avg_review
FROM gld_fact_orders LEFT JOIN gld_dim_date calendar USING (date_key)
GROUP BY ROLLUP (calendar.year_month)
HAVING count(*) > 0
