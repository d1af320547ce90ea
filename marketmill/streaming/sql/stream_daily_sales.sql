SELECT
    order_purchase_timestamp::DATE AS order_date,
    count(DISTINCT order_id) AS total_orders,
    count(*) AS total_items_sold,
    sum(price)::DECIMAL(20, 2) AS total_revenue,
    sum(freight_value)::DECIMAL(20, 2) AS total_freight
FROM brz_order_items JOIN brz_orders USING (order_id)
GROUP BY 1
