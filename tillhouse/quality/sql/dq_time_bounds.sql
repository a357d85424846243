WITH order_times AS (
    SELECT 'sales_order' AS table_name, 'order_date' AS column_name, order_id AS row_id, order_date AS value
    FROM all_orders
),
times AS (
    SELECT * FROM order_times
    UNION ALL SELECT 'customer_account', 'created_at', customer_id, created_at FROM customers
    UNION ALL SELECT 'address', 'created_at', address_id, created_at FROM addresses
    UNION ALL SELECT 'payment', 'paid_at', payment_id, paid_at FROM all_payments
    UNION ALL SELECT 'shipment', 'shipped_at', shipment_id, shipped_at FROM all_shipments
    UNION ALL SELECT 'shipment', 'delivered_at', shipment_id, delivered_at FROM all_shipments
    UNION ALL SELECT 'web_session', 'started_at', session_id, started_at FROM all_sessions
    UNION ALL SELECT 'web_session', 'ended_at', session_id, ended_at FROM all_sessions
    UNION ALL SELECT 'nps_response', 'responded_at', nps_id, responded_at FROM all_responses
)
SELECT 'not_after_cutoff' AS rule, * FROM times WHERE value > TIMESTAMP '2025-09-30 23:59:59'
UNION ALL SELECT 'order_in_period', *
          FROM order_times WHERE value < TIMESTAMP '2024-01-01' OR value > TIMESTAMP '2025-09-30 23:59:59'
UNION ALL SELECT 'session_interval', 'web_session', 'ended_at', session_id, ended_at
          FROM all_sessions WHERE ended_at < started_at
UNION ALL SELECT 'store_hours', 'sales_order', 'order_date', order_id, order_date FROM all_orders
          WHERE channel_id = 2 AND (dayname(order_date) = 'Sunday' OR hour(order_date) NOT BETWEEN 10 AND 20
                                    OR order_date::DATE IN (SELECT day FROM holidays))
