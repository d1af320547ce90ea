SELECT order_item_key, order_id, price, freight_value FROM gld_fact_orders WHERE least(price, freight_value) < 0
