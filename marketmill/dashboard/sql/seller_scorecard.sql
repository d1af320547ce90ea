SELECT seller_id, seller_city, seller_state, total_orders, total_revenue, avg_review_score, seller_tier
FROM gld_dim_sellers
