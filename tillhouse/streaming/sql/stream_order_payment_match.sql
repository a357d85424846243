SELECT o.order_id, count(payment_id) AS payments, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS paid_amount,
       min(paid_at) AS first_paid_at,
       CASE WHEN count(payment_id) = 0 THEN 'unpaid' WHEN paid_amount = total_amount THEN 'settled'
            ELSE 'amount_differs' END AS outcome
FROM all_orders o
LEFT JOIN all_payments p ON p.order_id = o.order_id AND p.status IN ('PAID', 'REFUNDED')
                        AND paid_at BETWEEN order_date AND order_date + INTERVAL 72 HOUR
WHERE order_date IS NOT NULL GROUP BY o.order_id, total_amount
