SELECT DISTINCT
    order_id, total_order_value, total_payment_value,
    (total_payment_value - total_order_value)::DECIMAL(20, 2) AS difference,
    CASE
        WHEN item_count = 0 THEN 'no_items'
        WHEN total_payment_value = 0 THEN 'unpaid'
        WHEN difference < 0 THEN 'underpaid'
        ELSE 'overpaid'
    END AS finding
FROM slv_orders_enriched
WHERE difference <> 0
