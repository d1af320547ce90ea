WITH keys (table_name, column_name, vals) AS (
    SELECT 'raw_orders', 'order_id', list(order_id) FROM raw_orders
    UNION ALL SELECT 'raw_customers', 'customer_id', list(customer_id) FROM raw_customers
    UNION ALL SELECT 'raw_products', 'product_id', list(product_id) FROM raw_products
    UNION ALL SELECT 'raw_sellers', 'seller_id', list(seller_id) FROM raw_sellers
    UNION ALL SELECT 'brz_orders', 'order_id', list(order_id) FROM brz_orders
    UNION ALL SELECT 'brz_customers', 'customer_id', list(customer_id) FROM brz_customers
    UNION ALL SELECT 'brz_products', 'product_id', list(product_id) FROM brz_products
    UNION ALL SELECT 'brz_sellers', 'seller_id', list(seller_id) FROM brz_sellers
    UNION ALL SELECT 'slv_orders_enriched', 'order_id', list(order_id) FROM slv_orders_enriched
    UNION ALL SELECT 'slv_products_translated', 'product_id', list(product_id) FROM slv_products_translated
    UNION ALL SELECT 'gld_fact_orders', 'order_item_key', list(order_item_key) FROM gld_fact_orders
    UNION ALL SELECT 'gld_dim_customers', 'customer_key', list(customer_key) FROM gld_dim_customers
    UNION ALL SELECT 'gld_dim_products', 'product_key', list(product_key) FROM gld_dim_products
    UNION ALL SELECT 'gld_dim_sellers', 'seller_key', list(seller_key) FROM gld_dim_sellers
    UNION ALL SELECT 'gld_dim_date', 'date_key', list(date_key::VARCHAR) FROM gld_dim_date
), results (table_name, column_name, check_name, failures) AS (
    SELECT table_name, column_name, 'unique', len([n FOR n IN map_values(list_histogram(vals)) IF n > 1]) FROM keys
    UNION ALL SELECT table_name, column_name, 'not_null', len(vals) - list_count(vals) FROM keys
    UNION ALL SELECT 'brz_orders', 'customer_id', 'not_null', count(*) - count(customer_id) FROM brz_orders
    UNION ALL SELECT 'brz_order_items', 'order_id', 'not_null', count(*) - count(order_id) FROM brz_order_items
    UNION ALL SELECT 'brz_order_items', 'product_id', 'not_null', count(*) - count(product_id) FROM brz_order_items
    UNION ALL SELECT 'brz_order_payments', 'order_id', 'not_null', count(*) - count(order_id) FROM brz_order_payments
    UNION ALL SELECT 'brz_order_reviews', 'review_id', 'not_null', count(*) - count(review_id) FROM brz_order_reviews
    UNION ALL
    SELECT 'brz_order_reviews', 'review_score', 'not_null', count(*) - count(review_score) FROM brz_order_reviews
    UNION ALL
    SELECT 'gld_fact_orders', name, 'not_null', (SELECT count(*) FROM check_not_null WHERE column_name = name)
    FROM unnest(['order_id', 'customer_key', 'product_key', 'seller_key', 'date_key', 'price']) required (name)
    UNION ALL
    SELECT
        'gld_fact_orders', name, 'relationships',
        (SELECT sum(fact_rows) FROM check_relationships WHERE column_name = name)
    FROM unnest(['customer_key', 'product_key', 'seller_key', 'date_key']) related (name)
    UNION ALL
    SELECT model, name, 'accepted_values', (SELECT count(*) FROM check_accepted_values WHERE column_name = name)
    FROM (VALUES ('brz_orders', 'order_status'), ('brz_order_payments', 'payment_type')) listed (model, name)
    UNION ALL SELECT 'gld_fact_orders', 'price', 'check_non_negative_amounts', count(*) FROM check_non_negative_amounts
    UNION ALL SELECT 'gld_fact_orders', 'review_score', 'check_review_range', count(*) FROM check_review_range
    UNION ALL SELECT 'gld_fact_orders', 'delivery_days', 'check_delivery_days', count(*) FROM check_delivery_days
)
SELECT * REPLACE (ifnull(failures, 0)::BIGINT AS failures), ifnull(failures, 0) = 0 AS passed FROM results
