SELECT order_number, count(*) AS persons, avg(value) AS avg_order_value, avg(wait) AS avg_days_since_previous
FROM (
    SELECT row_number() OVER own AS order_number, value, epoch(bought - lag(bought) OVER own) / 86400 AS wait
    FROM (
        SELECT person, order_id, total_order_value AS value, min(order_purchase_timestamp) AS bought
        FROM slv_orders_enriched JOIN account_owners USING (customer_id)
        WHERE order_purchase_timestamp IS NOT NULL
        GROUP BY ALL
    )
    WINDOW own AS (PARTITION BY person ORDER BY bought, order_id)
)
GROUP BY 1
