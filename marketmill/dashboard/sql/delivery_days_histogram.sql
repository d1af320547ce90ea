SELECT delivery_days, count(DISTINCT order_id) AS total_orders FROM timed_deliveries GROUP BY 1
