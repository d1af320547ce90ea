SELECT product_id AS product_key, product_id, product_category, listed.* EXCLUDE (product_id, product_category), sales.*
FROM slv_products_translated listed, LATERAL (
    SELECT
        count(DISTINCT order_id) AS times_ordered,
        ifnull(sum(price), 0)::DECIMAL(20, 2) AS total_revenue,
        ifnull(round(100 * sum(price) / count(price)) / 100, 0)::DECIMAL(10, 2) AS avg_price
    FROM brz_order_items sold WHERE sold.product_id = listed.product_id
) sales
