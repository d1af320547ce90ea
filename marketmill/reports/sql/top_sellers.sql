SELECT
    seller_key, seller_city, seller_state, seller_tier, total_orders, total_revenue, avg_review_score, total_items_sold
FROM gld_dim_sellers
WHERE total_orders > 0
ORDER BY total_revenue DESC, 1, 2, 3
LIMIT 25
