SELECT
    name || '.csv' AS file_name,
    'raw_' || name AS table_name,
    generate_subscripts(columns, 1) AS position,
    split_part(unnest(columns), ' ', 1) AS column_name,
    split_part(unnest(columns), ' ', 2) AS kind
FROM (VALUES
    ('orders', [
        'order_id text', 'customer_id text', 'order_status text', 'order_purchase_timestamp time',
        'order_approved_at time', 'order_delivered_carrier_date time', 'order_delivered_customer_date time',
        'order_estimated_delivery_date time'
    ]),
    ('order_items', [
        'order_id text', 'order_item_id whole', 'product_id text', 'seller_id text', 'shipping_limit_date time',
        'price number', 'freight_value number'
    ]),
    ('order_payments', [
        'order_id text', 'payment_sequential whole', 'payment_type text', 'payment_installments number',
        'payment_value number'
    ]),
    ('order_reviews', [
        'review_id text', 'order_id text', 'review_score number', 'review_comment_title text',
        'review_comment_message text', 'review_creation_date time', 'review_answer_timestamp time'
    ]),
    ('customers', [
        'customer_id text', 'customer_unique_id text', 'customer_zip_code_prefix whole', 'customer_city text',
        'customer_state text'
    ]),
    ('products', [
        'product_id text', 'product_category_name text', 'product_name_lenght number',
        'product_description_lenght number', 'product_photos_qty number', 'product_weight_g number',
        'product_length_cm number', 'product_height_cm number', 'product_width_cm number'
    ]),
    ('sellers', ['seller_id text', 'seller_zip_code_prefix whole', 'seller_city text', 'seller_state text']),
    ('geolocation', [
        'geolocation_zip_code_prefix whole', 'geolocation_lat number', 'geolocation_lng number',
        'geolocation_city text', 'geolocation_state text'
    ]),
    ('product_category_translation', ['product_category_name text', 'product_category_name_english text'])
) layouts (name, columns)
