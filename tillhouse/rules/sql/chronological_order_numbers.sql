SELECT order_id, order_date, 999999999 + row_number() OVER (ORDER BY order_date NULLS LAST, order_id) AS order_number
FROM all_orders
