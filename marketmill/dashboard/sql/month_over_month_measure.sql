WITH months AS (
    SELECT DISTINCT year::VARCHAR AS year, year_quarter AS quarter, year_month AS month,
        year_month AS this_month, strftime(order_date - INTERVAL 1 MONTH, '%Y-%m') AS month_before
    FROM gld_dim_date
    WHERE year = 2018
)
SELECT
    grain, period, customer_state,
    count(DISTINCT order_id) FILTER (year_month = this_month) AS total_orders,
    (sum(price) FILTER (year_month = this_month))::DECIMAL(20, 2) AS revenue,
    (sum(price) FILTER (year_month = month_before))::DECIMAL(20, 2) AS previous_revenue,
    ifnull((ifnull(revenue, 0) - previous_revenue) / nullif(previous_revenue, 0), 0) AS revenue_mom
FROM months UNPIVOT (period FOR grain IN (year, quarter, month))
JOIN star_rows ON year_month IN (this_month, month_before)
WHERE seller_tier IN ('Silver', 'Gold', 'Platinum')
GROUP BY 1, 2, 3
HAVING revenue IS NOT NULL OR previous_revenue IS NOT NULL
