SELECT
    order_id, update_id, updated_at, order_status,
    day(order_delivered_customer_date - order_purchase_timestamp)::INTEGER AS delivery_days,
    (order_delivered_customer_date <= order_estimated_delivery_date) IS TRUE AS is_delivered_on_time
FROM newest_updates
