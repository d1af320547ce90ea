SELECT
    order_date,
    count(DISTINCT order_id) AS open_orders,
    count(DISTINCT order_id) FILTER (order_estimated_delivery_date::DATE < order_date) AS overdue_orders
FROM gld_dim_date
LEFT JOIN (FROM brz_orders WHERE ifnull(order_status, '') NOT IN ('canceled', 'unavailable'))
    ON order_purchase_timestamp::DATE <= order_date
    AND ifnull(order_delivered_customer_date::DATE, DATE '9999-12-31') > order_date
GROUP BY 1
