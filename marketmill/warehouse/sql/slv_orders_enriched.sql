SELECT
    header.*,
    day(order_delivered_customer_date - order_purchase_timestamp)::INTEGER AS delivery_days,
    day(order_estimated_delivery_date - order_delivered_customer_date)::INTEGER AS delivery_vs_estimate_days,
    (order_delivered_customer_date <= order_estimated_delivery_date) IS TRUE AS is_delivered_on_time,
    ifnull(bought.lines, 0) AS item_count,
    ifnull(bought.goods, 0)::DECIMAL(20, 2) AS total_price,
    ifnull(bought.shipping, 0)::DECIMAL(20, 2) AS total_freight,
    ifnull(bought.goods + bought.shipping, 0)::DECIMAL(20, 2) AS total_order_value,
    bought.seller AS primary_seller_id,
    bought.product AS primary_product_id,
    ifnull(paid.amount, 0)::DECIMAL(20, 2) AS total_payment_value,
    list_unique(paid.types)::BIGINT AS payment_type_count,
    paid.installments AS max_installments,
    paid.types[1] AS primary_payment_type,
    score AS avg_review_score,
    ifnull(reviews, 0) AS review_count
FROM brz_orders header
LEFT JOIN (
    SELECT order_id, count(*), sum(price), sum(freight_value), min(seller_id), min(product_id)
    FROM brz_order_items GROUP BY ALL
) bought (order_id, lines, goods, shipping, seller, product) USING (order_id)
LEFT JOIN (
    SELECT
        order_id, sum(payment_value), max(payment_installments),
        list(payment_type ORDER BY payment_value DESC NULLS FIRST, payment_sequential, payment_type)
    FROM brz_order_payments GROUP BY ALL
) paid (order_id, amount, installments, types) USING (order_id)
LEFT JOIN order_scores USING (order_id)
