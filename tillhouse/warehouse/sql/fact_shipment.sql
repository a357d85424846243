SELECT shipment_id, order_id, customer_key, channel_key, store_key,
       (SELECT date_key FROM calendar c WHERE c.day = CAST(shipped_at AS DATE)) AS shipped_date_key,
       (SELECT date_key FROM calendar c WHERE c.day = CAST(delivered_at AS DATE)) AS delivered_date_key,
       carrier, tracking_number, s.status, shipped_at, delivered_at
FROM all_shipments s JOIN loaded_orders USING (order_id)
WHERE s.status IN ('READY', 'SHIPPED', 'DELIVERED', 'CANCELLED')
