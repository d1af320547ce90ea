SELECT customer_id, min(customer_unique_id) AS person FROM brz_customers GROUP BY ALL HAVING person IS NOT NULL
