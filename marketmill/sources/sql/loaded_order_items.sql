SELECT
    v[1] AS order_id, v[2]::BIGINT AS order_item_id, v[3] AS product_id, v[4] AS seller_id,
    v[5]::TIMESTAMP AS shipping_limit_date, v[6]::DOUBLE AS price, v[7]::DOUBLE AS freight_value
FROM loaded_records
WHERE table_name = 'raw_order_items'
