SELECT DISTINCT
    order_id, review_id, review_score,
    day(order_delivered_customer_date - order_estimated_delivery_date)::INTEGER AS days_late
FROM brz_orders JOIN brz_order_reviews USING (order_id)
WHERE review_score IN (1, 2) AND order_delivered_customer_date > order_estimated_delivery_date
