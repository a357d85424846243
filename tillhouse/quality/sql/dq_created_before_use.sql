SELECT *
FROM (
    SELECT 'order_after_signup' AS rule, order_id AS row_id, 'customer_id' AS column_name, order_date AS used_at,
           created_at
    FROM all_orders JOIN customers USING (customer_id)
    UNION ALL SELECT 'address_before_order', order_id, 'billing_address_id', order_date, created_at
              FROM all_orders JOIN addresses ON address_id = billing_address_id
    UNION ALL SELECT 'address_before_order', order_id, 'shipping_address_id', order_date, created_at
              FROM all_orders JOIN addresses ON address_id = shipping_address_id
    UNION ALL SELECT 'session_after_signup', session_id, 'customer_id', started_at, created_at
              FROM all_sessions JOIN customers USING (customer_id)
)
WHERE used_at < created_at
