SELECT
    (SELECT min(customer_state) FROM brz_customers c WHERE c.customer_id = o.customer_id) AS customer_state,
    epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS days
FROM brz_orders o
WHERE order_status = 'delivered' AND days IS NOT NULL
