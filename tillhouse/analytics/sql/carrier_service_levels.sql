SELECT carrier, strftime(shipped_at, '%Y-%m') AS month, count(*) AS shipments,
       count(*) FILTER (delivered_at::DATE < earliest_date) AS early,
       count(*) FILTER (delivered_at::DATE BETWEEN earliest_date AND latest_date) AS on_time,
       count(*) FILTER (delivered_at::DATE > latest_date) AS late,
       count(*) FILTER (delivered_at IS NULL AND latest_date <= DATE '2025-09-30') AS overdue,
       count(*) FILTER (delivered_at IS NULL AND latest_date > DATE '2025-09-30') AS in_transit,
       100 * (early + on_time) / nullif(shipments - in_transit, 0) AS kept_pct
FROM all_shipments JOIN {{expected_delivery_window}} USING (shipment_id)
GROUP BY carrier, month
