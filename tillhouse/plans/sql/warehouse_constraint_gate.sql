WITH orders AS (
    SELECT order_id, count(*) AS copies, any_value(channel_id IN (1, 2)) AS has_channel,
           any_value(order_date::DATE IN (SELECT day FROM calendar)) AS has_day
    FROM sales_order GROUP BY order_id
),
tests AS (
    SELECT 'fact_order' AS table_name, unnest(['order_id', 'channel_key', 'date_key']) AS column_name,
           unnest([copies = 1, has_channel, has_day]) AS passed
    FROM orders
    UNION ALL
    SELECT 'fact_order_item',
           unnest(['order_item_id', 'channel_key', 'date_key', 'product_key', 'quantity', 'unit_price',
                   'discount_amount', 'line_total']),
           unnest([n = 1, has_channel, has_day, product_key > 0, quantity > 0, unit_price IS NOT NULL,
                   discount_amount IS NOT NULL, line_total IS NOT NULL])
    FROM (SELECT *, count(*) AS n FROM sales_order_item GROUP BY ALL)
    JOIN orders USING (order_id) LEFT JOIN product_keys USING (product_id)
    UNION ALL
    SELECT 'fact_payment', unnest(['payment_id', 'channel_key', 'method', 'status', 'amount']),
           unnest([n = 1, has_channel, method IN ('CASH', 'CARD', 'TRANSFER', 'GATEWAY'),
                   status IN ('PENDING', 'PAID', 'FAILED', 'REFUNDED'), amount IS NOT NULL])
    FROM (SELECT *, count(*) AS n FROM payment GROUP BY ALL) JOIN orders USING (order_id)
    UNION ALL
    SELECT 'fact_shipment', unnest(['shipment_id', 'channel_key', 'status']),
           unnest([n = 1, has_channel, status IN ('READY', 'SHIPPED', 'DELIVERED', 'CANCELLED')])
    FROM (SELECT *, count(*) AS n FROM shipment GROUP BY ALL) JOIN orders USING (order_id)
    UNION ALL
    SELECT 'fact_web_session', unnest(['session_id', 'date_key', 'started_at']),
           unnest([n = 1, date_key > 0, started_at IS NOT NULL])
    FROM (SELECT *, count(*) AS n FROM web_session GROUP BY ALL) LEFT JOIN calendar ON day = started_at::DATE
    UNION ALL
    SELECT 'fact_nps_response', unnest(['nps_id', 'channel_key', 'date_key', 'score', 'responded_at']),
           unnest([n = 1, channel_id IN (1, 2), date_key > 0, score BETWEEN 0 AND 10, responded_at IS NOT NULL])
    FROM (SELECT *, count(*) AS n FROM nps_response GROUP BY ALL) LEFT JOIN calendar ON day = responded_at::DATE
)
SELECT table_name, column_name, count(*) AS breaches FROM tests WHERE passed IS NOT TRUE GROUP BY ALL
