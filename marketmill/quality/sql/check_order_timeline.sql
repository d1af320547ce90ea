SELECT order_id, 'negative_approval_time' AS conflict FROM brz_orders WHERE order_approved_at < order_purchase_timestamp
UNION SELECT order_id, 'negative_handling_time' FROM brz_orders WHERE order_delivered_carrier_date < order_approved_at
UNION SELECT order_id, 'negative_transit_time' FROM brz_orders
    WHERE order_delivered_customer_date < order_delivered_carrier_date
UNION SELECT order_id, 'delivered_without_time' FROM brz_orders
    WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
UNION SELECT order_id, 'arrived_but_not_delivered' FROM brz_orders
    WHERE order_status <> 'delivered' AND order_delivered_customer_date IS NOT NULL
