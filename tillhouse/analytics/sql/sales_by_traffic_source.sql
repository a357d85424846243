WITH credited AS (
    SELECT o.month, o.total_amount, s.session_id, s.source
    FROM valid_orders o
    LEFT JOIN all_sessions s ON s.customer_id = o.customer_id AND started_at <= order_date
                            AND coalesce(ended_at, TIMESTAMP 'infinity') >= order_date
    WHERE channel_id = 1
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY started_at DESC, session_id DESC) = 1
)
SELECT month, session_id IS NOT NULL AS matched, source, count(*) AS orders,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS sales
FROM credited GROUP BY ALL
