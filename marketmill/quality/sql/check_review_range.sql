SELECT order_item_key, order_id, review_score FROM gld_fact_orders WHERE review_score NOT BETWEEN 1 AND 5
