WITH month_ends AS (
    SELECT DISTINCT
        seller_key,
        date_trunc('month', order_purchase_timestamp)::DATE AS valid_from,
        (sum(ifnull(price, 0)) OVER (PARTITION BY seller_key ORDER BY valid_from))::DECIMAL(20, 2) AS so_far
    FROM gld_fact_orders
    WHERE seller_key IS NOT NULL AND valid_from IS NOT NULL
), entries AS (
    SELECT * FROM month_ends ASOF JOIN tier_floors ON so_far >= least_revenue
    QUALIFY tier IS DISTINCT FROM lag(tier) OVER (PARTITION BY seller_key ORDER BY valid_from)
)
SELECT
    seller_key, valid_from, lead(valid_from) OVER (PARTITION BY seller_key ORDER BY valid_from) AS valid_to,
    tier AS seller_tier, so_far AS revenue_at_entry
FROM entries
