WITH monthly AS (
    SELECT
        if(grouping(product_category) = 1, 'all', 'category') AS scope, product_category,
        make_date(year, month, 1) AS first_day, sum(price)::DECIMAL(20, 2) AS amount
    FROM star_rows
    GROUP BY year, month, ROLLUP (product_category)
    HAVING amount IS NOT NULL AND year IS NOT NULL
)
SELECT
    ifnull(this.scope, prior.scope) AS scope,
    ifnull(this.product_category, prior.product_category) AS product_category,
    strftime(ifnull(this.first_day, prior.first_day + INTERVAL 1 MONTH), '%Y-%m') AS year_month,
    this.amount AS revenue,
    prior.amount AS previous_revenue,
    ifnull((ifnull(this.amount, 0) - prior.amount) / nullif(prior.amount, 0), 0) AS revenue_mom
FROM monthly this FULL JOIN monthly prior
    ON this.scope = prior.scope
    AND this.product_category IS NOT DISTINCT FROM prior.product_category
    AND this.first_day = prior.first_day + INTERVAL 1 MONTH
WHERE year_month < '2019'
