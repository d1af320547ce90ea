SELECT
    count(*) FILTER (total_orders = 1) AS one_time_customers,
    count(*) FILTER (total_orders > 1) AS repeat_customers,
    avg(avg_order_value) FILTER (total_orders = 1) AS one_time_avg_order_value,
    avg(avg_order_value) FILTER (total_orders > 1) AS repeat_avg_order_value,
    repeat_avg_order_value / nullif(one_time_avg_order_value, 0) AS value_ratio
FROM (SELECT DISTINCT ON (customer_key) * FROM gld_dim_customers)
