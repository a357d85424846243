SELECT 'state_combination' AS rule, o.order_id, o.status AS order_status, p.status AS payment_status,
       s.status AS shipment_status
FROM all_orders o JOIN first_payments p ON p.order_id = o.order_id LEFT JOIN first_shipments s
    ON s.order_id = o.order_id
WHERE CASE WHEN s.shipment_id IS NULL
           THEN o.status || '/' || p.status
               IN ('CREATED/PENDING', 'CANCELLED/FAILED', 'FULFILLED/PAID', 'REFUNDED/REFUNDED')
           ELSE o.status || '/' || p.status || '/' || s.status IN (
               'CANCELLED/REFUNDED/CANCELLED', 'PAID/PAID/READY', 'PAID/PAID/SHIPPED', 'FULFILLED/PAID/DELIVERED',
               'REFUNDED/REFUNDED/DELIVERED')
      END IS NOT TRUE
UNION ALL SELECT 'one_payment', order_id, NULL, NULL, NULL FROM all_orders o
          WHERE (SELECT count(*) FROM all_payments p WHERE p.order_id = o.order_id) <> 1
UNION ALL SELECT 'max_one_shipment', order_id, NULL, NULL, NULL FROM all_shipments
          WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'paid_online_ships', order_id, NULL, NULL, NULL FROM order_timelines
          WHERE channel_id = 1 AND status IN ('PAID', 'FULFILLED', 'REFUNDED') AND NOT ships
