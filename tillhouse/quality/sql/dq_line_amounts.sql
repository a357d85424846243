SELECT 'line_total' AS rule, order_item_id, order_id, product_id
FROM all_lines WHERE abs(quantity * unit_price::DECIMAL(28, 2) - discount_amount - line_total) > 0.01
UNION ALL
SELECT 'list_price', order_item_id, order_id, product_id
FROM all_lines JOIN product USING (product_id) WHERE unit_price <> list_price
UNION ALL
SELECT 'one_line_per_product', min(order_item_id), order_id, product_id
FROM all_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id, product_id HAVING count(*) > 1
