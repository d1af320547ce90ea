WITH weights AS (
    SELECT product_id, max(kg) AS billable
    FROM (
        SELECT
            product_id,
            unnest([product_weight_g / 1000, product_length_cm * product_height_cm * product_width_cm / 6000]) AS kg
        FROM brz_products
    )
    WHERE kg > 0 AND isfinite(kg)
    GROUP BY 1
), bands AS (
    SELECT product_id, (SELECT min(2 ** n) FROM range(1024) powers (n) WHERE 2 ** n >= billable) AS up_to_kg
    FROM weights
)
SELECT
    up_to_kg,
    count(*) AS items_sold,
    avg(freight_value) AS avg_freight,
    sum(freight_value) / nullif(sum(price), 0) AS freight_to_price
FROM brz_order_items LEFT JOIN bands USING (product_id)
WHERE price + freight_value IS NOT NULL
GROUP BY 1
