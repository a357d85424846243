WITH due AS (
    SELECT customer_id, channel_id,
           min(if(shipment_id IS NULL, order_date::DATE + 1, delivered_at::DATE + 7)) AS earliest_due
    FROM all_orders o LEFT JOIN first_shipments USING (order_id)
    WHERE o.status IN ('FULFILLED', 'REFUNDED') GROUP BY ALL
)
SELECT 'survey_after_fulfilment' AS rule, nps_id, earliest_due
FROM all_responses LEFT JOIN due USING (customer_id, channel_id)
WHERE customer_id IS NOT NULL AND responded_at IS NOT NULL AND (earliest_due <= responded_at::DATE) IS NOT TRUE
