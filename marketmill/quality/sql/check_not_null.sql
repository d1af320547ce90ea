SELECT
    unnest([
        if(order_item_key IS NULL, 'order_item_key', NULL),
        if(order_id IS NULL, 'order_id', NULL),
        if(customer_key IS NULL, 'customer_key', NULL),
        if(product_key IS NULL, 'product_key', NULL),
        if(seller_key IS NULL, 'seller_key', NULL),
        if(date_key IS NULL, 'date_key', NULL),
        if(price IS NULL, 'price', NULL)
    ].list_distinct()) AS column_name,
    order_item_key, order_id
FROM gld_fact_orders
