WITH purchases AS (
    SELECT person, order_purchase_timestamp AS bought, min(bought) OVER (PARTITION BY person) AS first_bought
    FROM brz_orders JOIN account_owners USING (customer_id)
    WHERE bought IS NOT NULL
), cells AS (
    SELECT
        strftime(first_bought, '%Y-%m') AS cohort_month,
        date_diff('month', first_bought, bought)::INTEGER AS months_since,
        count(DISTINCT person) AS active_persons
    FROM purchases
    GROUP BY ALL
)
SELECT cells.*, start.active_persons AS cohort_size, cells.active_persons / cohort_size AS retention_rate
FROM cells JOIN cells start ON start.cohort_month = cells.cohort_month AND start.months_since = 0
