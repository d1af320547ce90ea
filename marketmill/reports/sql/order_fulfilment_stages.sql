SELECT
    year_month, was_late, count(*) AS deliveries,
    avg(approval) AS avg_approval_days, avg(handling) AS avg_handling_days, avg(transit) AS avg_transit_days
FROM (
    SELECT
        strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
        order_delivered_customer_date > order_estimated_delivery_date AS was_late,
        epoch(order_approved_at - order_purchase_timestamp) / 86400 AS approval,
        epoch(order_delivered_carrier_date - order_approved_at) / 86400 AS handling,
        epoch(order_delivered_customer_date - order_delivered_carrier_date) / 86400 AS transit
    FROM brz_orders
    WHERE order_status = 'delivered'
)
WHERE approval + handling + transit IS NOT NULL AND was_late IS NOT NULL
GROUP BY 1, 2
