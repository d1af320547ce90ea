SELECT * REPLACE (
    TRY_CAST(round_even(payment_installments, 0) AS INTEGER) AS payment_installments,
    TRY_CAST(payment_value::VARCHAR AS DECIMAL(10, 2)) AS payment_value
)
FROM raw_order_payments
WHERE order_id IS NOT NULL
