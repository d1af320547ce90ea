SELECT
    seller_id,
    count(*) AS dispatched_items,
    count(*) FILTER (missed) AS late_dispatches,
    late_dispatches / dispatched_items AS late_dispatch_rate,
    count(*) FILTER (missed AND order_delivered_customer_date > order_estimated_delivery_date) AS late_to_customer
FROM (
    SELECT *, order_delivered_carrier_date > shipping_limit_date AS missed
    FROM brz_order_items JOIN brz_orders USING (order_id)
)
WHERE seller_id IS NOT NULL AND missed IS NOT NULL
GROUP BY 1
