SELECT
    file_name, record_no, record_text,
    regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^",\r\n]*)', 1) AS fields,
    CASE
        WHEN list_aggregate(fields, 'string_agg', ',') <> record_text THEN 'broken_quoting'
        WHEN len(fields) > column_count THEN 'surplus_fields'
    END AS rejection,
    table_name, column_count
FROM export_records
JOIN (SELECT file_name, table_name, count(*) AS column_count FROM export_columns GROUP BY ALL) USING (file_name)
WHERE regexp_matches(record_text, '[^\t-\r\x{85}\pZ]')
