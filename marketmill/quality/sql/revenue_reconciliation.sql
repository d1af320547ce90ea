SELECT
    order_matches, product_matches, seller_matches,
    count(*) AS items, ifnull(sum(price), 0)::DECIMAL(20, 2) AS revenue
FROM (
    SELECT
        price,
        (SELECT count(*) FROM raw_orders o WHERE o.order_id = item.order_id) AS order_matches,
        (SELECT count(*) FROM raw_products p WHERE p.product_id = item.product_id) AS product_matches,
        (SELECT count(*) FROM raw_sellers s WHERE s.seller_id = item.seller_id) AS seller_matches
    FROM brz_order_items item
)
GROUP BY ALL
