SELECT
    product_id,
    listed.product_category_name AS product_category_portuguese,
    ifnull(
        (SELECT product_category_name_english FROM category_translation lookup
         WHERE lookup.product_category_name = listed.product_category_name),
        ifnull(listed.product_category_name, 'unknown')
    ) AS product_category,
    listed.* EXCLUDE (product_id, product_category_name)
FROM brz_products listed
