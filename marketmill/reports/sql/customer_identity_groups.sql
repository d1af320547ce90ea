WITH RECURSIVE links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM brz_customers a JOIN brz_customers b USING (customer_unique_id)
), reach (origin, reached) AS (
    SELECT customer_id, customer_id FROM brz_customers
    UNION
    SELECT origin, there FROM reach JOIN links ON here = reached
)
SELECT
    origin AS customer_id,
    min(reached) AS group_id,
    count(DISTINCT reached) AS group_accounts,
    count(DISTINCT customer_unique_id) AS group_persons
FROM reach JOIN brz_customers account ON account.customer_id = reached
GROUP BY origin
