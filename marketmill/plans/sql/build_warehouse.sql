SELECT
    model,
    CASE model[:3] WHEN 'brz' THEN 'bronze' WHEN 'slv' THEN 'silver' ELSE 'gold' END AS layer,
    if(layer = 'gold', 'table', 'view') AS materialized,
    row_count,
    total::DECIMAL(20, 2) AS control_total
FROM (
    SELECT 'brz_order_items', count(*), sum(price) FROM brz_order_items
    UNION ALL SELECT 'brz_order_payments', count(*), sum(payment_value) FROM brz_order_payments
    UNION ALL SELECT 'brz_order_reviews', count(*), NULL FROM brz_order_reviews
    UNION ALL SELECT 'brz_orders', count(*), NULL FROM brz_orders
    UNION ALL SELECT 'brz_customers', count(*), NULL FROM brz_customers
    UNION ALL SELECT 'brz_products', count(*), NULL FROM brz_products
    UNION ALL SELECT 'brz_sellers', count(*), NULL FROM brz_sellers
    UNION ALL SELECT 'slv_orders_enriched', count(*), sum(total_order_value) FROM slv_orders_enriched
    UNION ALL SELECT 'slv_products_translated', count(*), NULL FROM slv_products_translated
    UNION ALL SELECT 'gld_fact_orders', count(*), sum(price) FROM gld_fact_orders
    UNION ALL SELECT 'gld_dim_customers', count(*), sum(lifetime_value) FROM gld_dim_customers
    UNION ALL SELECT 'gld_dim_products', count(*), sum(total_revenue) FROM gld_dim_products
    UNION ALL SELECT 'gld_dim_sellers', count(*), sum(total_revenue) FROM gld_dim_sellers
    UNION ALL SELECT 'gld_dim_date', count(*), NULL FROM gld_dim_date
) models (model, row_count, total)
