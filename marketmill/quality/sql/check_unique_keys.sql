SELECT *, count(*) AS occurrences
FROM (
    SELECT 'raw_orders', 'order_id', order_id FROM raw_orders
    UNION ALL SELECT 'raw_customers', 'customer_id', customer_id FROM raw_customers
    UNION ALL SELECT 'raw_products', 'product_id', product_id FROM raw_products
    UNION ALL SELECT 'raw_sellers', 'seller_id', seller_id FROM raw_sellers
    UNION ALL SELECT 'gld_fact_orders', 'order_item_key', order_item_key FROM gld_fact_orders
) keys (table_name, column_name, key_value)
GROUP BY 1, 2, 3
HAVING count(key_value) > 1
