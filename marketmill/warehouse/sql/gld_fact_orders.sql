SELECT
    md5(order_id || '-' || ifnull(order_item_id::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS order_item_key,
    order_id, order_item_id, customer_id AS customer_key, product_id AS product_key, seller_id AS seller_key,
    strftime(order_purchase_timestamp, '%Y%m%d')::INTEGER AS date_key,
    order_status, order_purchase_timestamp, order_approved_at,
    order_delivered_customer_date, order_estimated_delivery_date,
    price, freight_value, (price + freight_value)::DECIMAL(11, 2) AS total_item_value,
    delivery_days, delivery_vs_estimate_days, is_delivered_on_time,
    avg_review_score AS review_score, primary_payment_type, max_installments
FROM brz_order_items JOIN slv_orders_enriched USING (order_id)
