SELECT order_id, customer_id, channel_id,
       if(counter_sale, order_date::DATE + 1, delivered_at::DATE + 7) + TIME '10:00:00' AS survey_at
FROM order_timelines
WHERE paid_at IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED' AND survey_at IS NOT NULL
