WITH baskets AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS product_orders
    FROM brz_order_items
    GROUP BY 1, 2
)
SELECT
    a.product_id AS product_a, b.product_id AS product_b,
    count(*) AS orders_together, a.product_orders AS orders_a, b.product_orders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.product_orders * b.product_orders) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 2
