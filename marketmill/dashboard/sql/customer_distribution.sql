SELECT
    ['state_segment', 'state', 'segment'][grouping(customer_state, customer_segment) + 1] AS grain,
    customer_state, customer_segment, count(*) AS customers
FROM gld_dim_customers
GROUP BY GROUPING SETS ((customer_state, customer_segment), customer_state, customer_segment)
