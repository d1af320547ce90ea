SELECT *, (SELECT arg_max(tier, least_revenue) FROM tier_floors WHERE least_revenue <= total_revenue) AS seller_tier
FROM (
    SELECT
        seller_id,
        count(*) AS total_items_sold,
        ifnull(sum(price), 0)::DECIMAL(20, 2) AS total_revenue,
        ifnull(round(100 * sum(price) / count(price)) / 100, 0)::DECIMAL(10, 2) AS avg_item_price
    FROM brz_order_items
    WHERE seller_id IS NOT NULL
    GROUP BY 1
)
