WITH reasons AS (
    SELECT 'fact_order' AS table_name, order_id AS id,
           CASE WHEN channel_id IN (1, 2) THEN 'bad_date' ELSE 'bad_channel' END AS reason
    FROM all_orders ANTI JOIN loaded_orders USING (order_id)
    UNION ALL
    SELECT 'fact_order_item', order_item_id,
           CASE WHEN o.order_id IS NULL THEN 'order_not_loaded'
                WHEN NOT EXISTS (SELECT 1 FROM product p WHERE p.product_id = l.product_id) THEN 'bad_product'
                WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
                WHEN unit_price IS NULL THEN 'bad_unit_price'
                WHEN discount_amount IS NULL THEN 'bad_discount_amount'
                WHEN line_total IS NULL THEN 'bad_line_total' END
    FROM all_lines l LEFT JOIN loaded_orders o ON o.order_id = l.order_id
    UNION ALL
    SELECT 'fact_payment', payment_id,
           CASE WHEN o.order_id IS NULL THEN 'order_not_loaded'
                WHEN coalesce(method, '') NOT IN ('CASH', 'CARD', 'TRANSFER', 'GATEWAY') THEN 'bad_method'
                WHEN coalesce(p.status, '') NOT IN ('PENDING', 'PAID', 'FAILED', 'REFUNDED') THEN 'bad_status'
                WHEN amount IS NULL THEN 'bad_amount' END
    FROM all_payments p LEFT JOIN loaded_orders o ON o.order_id = p.order_id
    UNION ALL
    SELECT 'fact_shipment', shipment_id,
           CASE WHEN o.order_id IS NULL THEN 'order_not_loaded'
                WHEN coalesce(s.status, '') NOT IN ('READY', 'SHIPPED', 'DELIVERED', 'CANCELLED') THEN 'bad_status' END
    FROM all_shipments s LEFT JOIN loaded_orders o ON o.order_id = s.order_id
    UNION ALL
    SELECT 'fact_web_session', session_id, 'bad_date' FROM all_sessions ANTI JOIN loaded_sessions USING (session_id)
    UNION ALL
    SELECT 'fact_nps_response', nps_id, outcome FROM {{stream_nps_fact_load}} WHERE outcome <> 'loaded'
)
SELECT table_name, reason, count(*) AS rejected, min(id) AS first_id FROM reasons WHERE reason IS NOT NULL GROUP BY ALL
