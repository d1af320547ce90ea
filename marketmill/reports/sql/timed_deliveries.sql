SELECT *, (
    SELECT min(label)
    FROM (VALUES
        (5, '01. 0-5 days'), (10, '02. 6-10 days'), (15, '03. 11-15 days'),
        (20, '04. 16-20 days'), (30, '05. 21-30 days'), (NULL, '06. 30+ days')
    ) buckets (most_days, label)
    WHERE (delivery_days > most_days) IS NOT TRUE
) AS delivery_bucket
FROM gld_fact_orders
WHERE delivery_days IS NOT NULL
