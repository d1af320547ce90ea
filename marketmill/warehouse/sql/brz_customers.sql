SELECT * REPLACE (
    CASE WHEN customer_city = '' THEN '' ELSE array_to_string(
        [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(customer_city, '[\pL\pN]+|[^\pL\pN]')], ''
    ) END AS customer_city,
    upper(customer_state) AS customer_state
) RENAME (customer_zip_code_prefix AS customer_zip)
FROM raw_customers
WHERE customer_id IS NOT NULL
