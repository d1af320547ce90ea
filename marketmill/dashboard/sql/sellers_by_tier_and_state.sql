SELECT if(grouping(seller_state) = 1, 'tier', 'tier_state') AS grain, seller_tier, seller_state, count(*) AS sellers
FROM gld_dim_sellers
GROUP BY seller_tier, ROLLUP (seller_state)
