SELECT
    ['year_quarter', 'year', 'quarter', 'all'][grouping(year, quarter) + 1] AS grain, year, quarter,
    sum(price)::DECIMAL(20, 2) AS total_revenue,
    count(DISTINCT order_id) AS total_orders,
    ifnull(total_revenue / total_orders, 0) AS average_order_value,
    avg(review_score) AS average_review_score
FROM gld_fact_orders LEFT JOIN gld_dim_date USING (date_key)
GROUP BY CUBE (year, quarter)
HAVING count(*) > 0
