SELECT DISTINCT * FROM sales_order WHERE order_id NOT IN (SELECT order_id FROM sales_order_change)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, batch_no, changed_at, operation) FROM sales_order_change
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
    AND operation IS DISTINCT FROM 'DELETE'
