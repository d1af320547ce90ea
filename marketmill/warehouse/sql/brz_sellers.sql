SELECT * REPLACE (
    CASE WHEN seller_city = '' THEN '' ELSE array_to_string(
        [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(seller_city, '[\pL\pN]+|[^\pL\pN]')], ''
    ) END AS seller_city,
    upper(seller_state) AS seller_state
) RENAME (seller_zip_code_prefix AS seller_zip)
FROM raw_sellers
WHERE seller_id IS NOT NULL
