SELECT order_item_key, order_id, delivery_days, order_status
FROM gld_fact_orders
WHERE order_delivered_customer_date <= order_purchase_timestamp - INTERVAL 24 HOURS AND order_status = 'delivered'
