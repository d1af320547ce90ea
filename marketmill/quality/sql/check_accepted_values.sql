SELECT *, count(*) AS occurrences
FROM (
    SELECT 'brz_orders', 'order_status', order_status FROM brz_orders
    WHERE order_status NOT IN (
        'delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved'
    )
    UNION ALL
    SELECT 'brz_order_payments', 'payment_type', payment_type FROM brz_order_payments
    WHERE payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
) unexpected (table_name, column_name, bad_value)
GROUP BY 1, 2, 3
