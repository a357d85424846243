SELECT order_item_id, order_id, product_key, customer_key, channel_key, date_key, store_key, order_status,
       quantity, unit_price, discount_amount, line_total
FROM loaded_lines
