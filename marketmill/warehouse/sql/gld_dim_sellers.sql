SELECT
    seller_id AS seller_key, listed.* EXCLUDE (seller_zip), seller_zip, sales.*,
    (SELECT arg_max(tier, least_revenue) FROM tier_floors WHERE least_revenue <= total_revenue) AS seller_tier
FROM brz_sellers listed, LATERAL (
    SELECT
        count(DISTINCT order_id) AS total_orders,
        count(*) AS total_items_sold,
        ifnull(sum(price), 0)::DECIMAL(20, 2) AS total_revenue,
        ifnull(round(100 * sum(price) / count(price)) / 100, 0)::DECIMAL(10, 2) AS avg_item_price,
        (round(100 * sum(score) / count(score)) / 100)::DECIMAL(3, 2) AS avg_review_score
    FROM brz_order_items sold LEFT JOIN order_scores USING (order_id) WHERE sold.seller_id = listed.seller_id
) sales
