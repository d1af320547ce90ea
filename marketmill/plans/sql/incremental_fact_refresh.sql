SELECT
    md5(order_id || '-' || ifnull(order_item_id::VARCHAR, '_dbt_utils_surrogate_key_null_')) AS order_item_key,
    order_id, order_item_id, customer_id AS customer_key, product_id AS product_key, seller_id AS seller_key,
    strftime(order_purchase_timestamp, '%Y%m%d')::INTEGER AS date_key,
    order_status, order_purchase_timestamp, order_approved_at,
    order_delivered_customer_date, order_estimated_delivery_date,
    price, freight_value, (price + freight_value)::DECIMAL(11, 2) AS total_item_value,
    day(order_delivered_customer_date - order_purchase_timestamp)::INTEGER AS delivery_days,
    day(order_estimated_delivery_date - order_delivered_customer_date)::INTEGER AS delivery_vs_estimate_days,
    (order_delivered_customer_date <= order_estimated_delivery_date) IS TRUE AS is_delivered_on_time,
    score AS review_score, primary_payment_type, max_installments
FROM brz_order_items
JOIN upsert_orders USING (order_id)
LEFT JOIN order_scores USING (order_id)
LEFT JOIN (
    SELECT
        order_id, max(payment_installments),
        first(payment_type ORDER BY payment_value DESC NULLS FIRST, payment_sequential, payment_type)
    FROM brz_order_payments GROUP BY ALL
) paid (order_id, max_installments, primary_payment_type) USING (order_id)
