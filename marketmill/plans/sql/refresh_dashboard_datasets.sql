FROM (
    SELECT 'executive_kpis', 1, 1::BIGINT
    UNION ALL SELECT 'revenue_trend', 1, count(DISTINCT [year_month]) FROM star_rows
    UNION ALL SELECT 'orders_by_status', 1, count(DISTINCT [order_status]) FROM star_rows
    UNION ALL SELECT 'category_details', 2, count(DISTINCT [product_category]) FROM star_rows
    UNION ALL SELECT 'category_revenue_vs_volume', 2, count(DISTINCT [product_category]) FROM star_rows
    UNION ALL SELECT 'top_categories', 2, least(count(DISTINCT [product_category]), 10) FROM star_rows
    UNION ALL SELECT 'customers_by_state', 3, count(DISTINCT [customer_state]) FROM gld_dim_customers
    UNION ALL SELECT 'customer_segment_breakdown', 3, count(DISTINCT customer_segment) FROM gld_dim_customers
    UNION ALL SELECT 'order_value_by_state', 3, count(DISTINCT [customer_state]) FROM star_rows
    UNION ALL SELECT 'customer_kpis', 3, 1
    UNION ALL SELECT 'delivery_days_histogram', 4, count(DISTINCT delivery_days) FROM timed_deliveries
    UNION ALL SELECT 'delivery_vs_review', 4, count(DISTINCT delivery_bucket) FROM timed_deliveries
    UNION ALL SELECT 'delivery_kpis', 4, 1
    UNION ALL SELECT 'on_time_vs_late_by_month', 4, count(DISTINCT [year_month]) FROM star_rows
    UNION ALL SELECT 'seller_revenue_vs_review', 5, count(DISTINCT [seller_id]) FROM star_rows
    UNION ALL SELECT 'top_sellers_by_revenue', 5, least(count(DISTINCT [seller_id]), 20) FROM star_rows
    UNION ALL SELECT 'sellers_by_tier', 5, count(DISTINCT seller_tier) FROM gld_dim_sellers
    UNION ALL SELECT 'seller_scorecard', 5, count(*) FROM gld_dim_sellers
) datasets (dataset, page, row_count)
