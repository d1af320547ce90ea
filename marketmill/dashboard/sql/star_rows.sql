SELECT *
FROM gld_fact_orders
LEFT JOIN gld_dim_date USING (date_key)
LEFT JOIN (
    SELECT customer_key, min(customer_state) AS customer_state, min(customer_segment) AS customer_segment
    FROM gld_dim_customers GROUP BY 1
) USING (customer_key)
LEFT JOIN (
    SELECT product_key, min(product_category) AS product_category FROM gld_dim_products GROUP BY 1
) USING (product_key)
LEFT JOIN (
    SELECT seller_key, seller_id, min(seller_state) AS seller_state, min(seller_tier) AS seller_tier
    FROM gld_dim_sellers GROUP BY 1, 2
) USING (seller_key)
