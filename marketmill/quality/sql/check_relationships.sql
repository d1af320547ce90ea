SELECT *, count(*) AS fact_rows
FROM (
    SELECT 'customer_key', customer_key FROM gld_fact_orders ANTI JOIN gld_dim_customers USING (customer_key)
    UNION ALL SELECT 'product_key', product_key FROM gld_fact_orders ANTI JOIN gld_dim_products USING (product_key)
    UNION ALL SELECT 'seller_key', seller_key FROM gld_fact_orders ANTI JOIN gld_dim_sellers USING (seller_key)
    UNION ALL SELECT 'date_key', date_key::VARCHAR FROM gld_fact_orders ANTI JOIN gld_dim_date USING (date_key)
) orphans (column_name, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY 1, 2
