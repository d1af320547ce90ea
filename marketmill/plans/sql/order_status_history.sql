WITH log AS (
    FROM order_updates
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY update_id DESC) = 1
), changes AS (
    FROM log
    QUALIFY [order_status] IS DISTINCT FROM lag([order_status]) OVER (PARTITION BY order_id ORDER BY updated_at)
)
SELECT
    order_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS valid_to,
    order_status, valid_to IS NULL AS is_current
FROM changes
