WITH l AS (SELECT order_id, count(*) AS n, sum(line_total) AS amount FROM all_lines GROUP BY ALL),
p AS (
    SELECT order_id, count(*) AS n, sum(amount) FILTER (status = 'PAID') AS amount, min(paid_at) AS first_paid_at
    FROM all_payments GROUP BY ALL
),
s AS (
    SELECT order_id, count(*) AS n, min(shipped_at) AS first_shipped_at, max(delivered_at) AS last_delivered_at
    FROM all_shipments GROUP BY ALL
)
SELECT order_id, total_amount, coalesce(l.n, 0) AS lines, coalesce(l.amount, 0)::DECIMAL(22, 2) AS line_sales,
       coalesce(p.n, 0) AS payments, coalesce(p.amount, 0)::DECIMAL(22, 2) AS paid_amount,
       (total_amount - paid_amount)::DECIMAL(22, 2) AS balance, coalesce(s.n, 0) AS shipments,
       first_paid_at, first_shipped_at, last_delivered_at
FROM loaded_orders LEFT JOIN l USING (order_id) LEFT JOIN p USING (order_id) LEFT JOIN s USING (order_id)
