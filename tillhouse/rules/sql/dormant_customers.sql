SELECT customer_id, if(last_order_at IS NULL, 'never_ordered', 'lapsed') AS reason, last_order_at
FROM (SELECT *, (SELECT max(order_date) FROM sales_order o WHERE o.customer_id = c.customer_id)
    AS last_order_at FROM customers c)
WHERE last_order_at < TIMESTAMP '2025-06-02 23:59:59' OR (last_order_at IS NULL
    AND created_at < TIMESTAMP '2025-04-03 23:59:59')
