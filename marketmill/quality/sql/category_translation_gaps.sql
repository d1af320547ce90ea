SELECT
    product_category_portuguese AS product_category_name, 'untranslated' AS finding,
    count(*) AS products, sum(total_revenue)::DECIMAL(20, 2) AS revenue
FROM (SELECT DISTINCT ON (product_category_portuguese, product_key) * FROM gld_dim_products)
WHERE product_category_portuguese IS NOT NULL
    AND product_category_portuguese NOT IN (SELECT product_category_name FROM category_translation)
GROUP BY 1
UNION ALL
SELECT product_category_name, 'unused', 0, 0
FROM category_translation ANTI JOIN brz_products USING (product_category_name)
