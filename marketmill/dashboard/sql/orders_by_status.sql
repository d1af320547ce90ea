SELECT *, total_orders / sum(total_orders) OVER () AS order_share
FROM (SELECT order_status, count(DISTINCT order_id) AS total_orders FROM gld_fact_orders GROUP BY 1)
