WITH written AS (
    SELECT
        export_columns.*, record_no, fields[position] AS field,
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS unquoted,
        CASE WHEN unquoted NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ) THEN regexp_replace(unquoted, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') END AS text
    FROM screened_records JOIN export_columns USING (file_name)
    WHERE rejection IS NULL
), understood AS (
    SELECT
        *,
        CASE WHEN kind IN ('number', 'whole')
            AND regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST(text AS DOUBLE))
        THEN text::DOUBLE END AS number,
        CASE
            WHEN kind = 'text' THEN text
            WHEN kind = 'number' THEN number::VARCHAR
            WHEN kind = 'whole' THEN if(number = floor(number), TRY_CAST(text AS BIGINT), NULL)::VARCHAR
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2})?') AND text >= '0001'
                THEN TRY_CAST(text AS TIMESTAMP)::VARCHAR
        END AS typed
    FROM written
), kept AS (
    SELECT min(record_no) AS record_no
    FROM (
        SELECT table_name, record_no, if(
            table_name = 'raw_geolocation',
            list(typed) FILTER (position = 1),
            list(if(number = 0, '0', ifnull(number::VARCHAR, text)) ORDER BY position)
        ) AS identity
        FROM understood
        GROUP BY 1, 2
    )
    GROUP BY table_name, identity
)
SELECT table_name, record_no, position, column_name, kind, text, typed FROM understood JOIN kept USING (record_no)
