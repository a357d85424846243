SELECT 'order_within_session' AS rule, order_id, customer_id, order_date
FROM all_orders o
WHERE channel_id = 1 AND order_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM web_session s
    WHERE s.customer_id = o.customer_id AND started_at <= order_date AND coalesce(ended_at, order_date) >= order_date
)
