SELECT 'shipment_fields' AS rule, shipment_id,
       CASE WHEN s.status IN ('READY', 'CANCELLED') THEN coalesce(shipped_at, delivered_at) IS NOT NULL
            WHEN s.status = 'SHIPPED' THEN shipped_at IS NULL OR delivered_at IS NOT NULL
            WHEN s.status = 'DELIVERED' THEN shipped_at IS NULL OR delivered_at IS NULL
            ELSE false END AS bad_times,
       (nullif(tracking_number, '') IS NULL) <> (shipped_at IS NULL) AS bad_tracking,
       (shipped_at < paid_at) IS TRUE AS before_payment,
       (delivered_at <= shipped_at) IS TRUE AS bad_sequence
FROM all_shipments s LEFT JOIN first_payments USING (order_id)
WHERE bad_times OR bad_tracking OR before_payment OR bad_sequence
