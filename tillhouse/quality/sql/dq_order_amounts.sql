SELECT rule, order_id, expected::DECIMAL(22, 2) AS expected, actual::DECIMAL(22, 2) AS actual
FROM (
    SELECT 'subtotal' AS rule, order_id, subtotal AS actual,
           (SELECT coalesce(sum(line_total), 0) FROM all_lines l WHERE l.order_id = o.order_id) AS expected
    FROM all_orders o
    UNION ALL SELECT 'tax', order_id, tax_amount, round(subtotal * 0.21, 2) FROM all_orders
    UNION ALL SELECT 'order_total', order_id, total_amount, subtotal + tax_amount + shipping_fee FROM all_orders
)
WHERE abs(actual - expected) > 0.01
UNION ALL SELECT 'order_has_lines', order_id, NULL, NULL FROM all_orders ANTI JOIN all_lines USING (order_id)
