WITH o AS (
    SELECT customer_id, count(*) AS n, count(*) FILTER (channel_id = 1) AS online, sum(total_amount) AS amount,
           min(order_date) AS first_order_at, max(order_date) AS last_order_at
    FROM valid_orders GROUP BY ALL
),
s AS (SELECT customer_id, count(*) AS n, max(started_at) AS last_session_at FROM loaded_sessions GROUP BY ALL),
r AS (
    SELECT customer_id, count(*) AS n, first(score ORDER BY responded_at DESC, nps_id DESC) AS last_score
    FROM loaded_responses GROUP BY ALL
)
SELECT customer_id, coalesce(o.n, 0) AS orders, coalesce(online, 0) AS online_orders,
       coalesce(amount, 0)::DECIMAL(22, 2) AS sales,
       first_order_at, last_order_at, coalesce(s.n, 0) AS sessions, last_session_at, coalesce(r.n, 0) AS responses,
       last_score
FROM customers LEFT JOIN o USING (customer_id) LEFT JOIN s USING (customer_id) LEFT JOIN r USING (customer_id)
