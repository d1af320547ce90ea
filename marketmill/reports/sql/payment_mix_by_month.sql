SELECT
    year_month, primary_payment_type,
    count(*) AS order_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY year_month) AS order_share,
    sum(total_payment_value)::DECIMAL(20, 2) AS total_payment_value,
    avg(max_installments) AS avg_installments
FROM slv_orders_enriched JOIN gld_dim_date ON order_date = order_purchase_timestamp::DATE
GROUP BY 1, 2
