SELECT
    table_name, column_name,
    count(record_no) AS rows_loaded,
    count(record_no) - count(text) AS missing_values,
    count(text) - count(typed) AS unreadable_values,
    count(typed) AS typed_values
FROM export_columns LEFT JOIN loaded_fields USING (table_name, column_name, kind)
WHERE kind IN ('time', 'number') AND table_name <> 'raw_geolocation'
GROUP BY 1, 2
