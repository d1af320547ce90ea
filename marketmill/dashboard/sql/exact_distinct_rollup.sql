SELECT
    ['month_category', 'month', 'category', 'all'][grouping(year_month, product_category) + 1] AS grain,
    year_month, product_category,
    count(*) AS total_items_sold,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_key) AS total_customers
FROM star_rows
GROUP BY CUBE (year_month, product_category)
HAVING count(*) > 0
