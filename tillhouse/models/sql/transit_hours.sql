SELECT shipment_id, epoch(delivered_at - shipped_at) / 3600 AS hours, delivered_at < '2025-07-01' AS is_example,
       shipped_at >= '2025-07-01' AS is_scored
FROM all_shipments WHERE '2024-01-01' <= shipped_at AND shipped_at < delivered_at AND delivered_at < '2025-10-01'
