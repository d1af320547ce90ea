SELECT * REPLACE (
    TRY_CAST(price::VARCHAR AS DECIMAL(10, 2)) AS price,
    TRY_CAST(freight_value::VARCHAR AS DECIMAL(10, 2)) AS freight_value
)
FROM loaded_order_items
WHERE order_id || product_id IS NOT NULL
