SELECT * REPLACE (TRY_CAST(round_even(review_score, 0) AS INTEGER) AS review_score)
FROM raw_order_reviews
WHERE review_id || order_id IS NOT NULL
