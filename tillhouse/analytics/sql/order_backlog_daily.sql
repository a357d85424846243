WITH shipping AS (SELECT * FROM order_timelines WHERE ships AND status IS DISTINCT FROM 'CANCELLED')
SELECT day, count(order_id) FILTER ((shipped_at::DATE <= day) IS NOT TRUE) AS awaiting_dispatch,
       count(order_id) FILTER (shipped_at::DATE <= day) AS in_transit,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS open_amount
FROM calendar LEFT JOIN shipping ON least(paid_at, shipped_at)::DATE <= day
    AND coalesce(delivered_at::DATE, DATE '9999-12-31') > day
GROUP BY day
