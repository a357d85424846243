WITH events AS (
    SELECT 'order' AS kind, order_date AS moment FROM all_orders
    UNION ALL SELECT 'session', started_at FROM all_sessions
    UNION ALL SELECT 'response', responded_at FROM all_responses
    UNION ALL SELECT 'none', NULL
)
SELECT c.date_key, c.day AS calendar_date, year(c.day)::INTEGER AS year, month(c.day)::INTEGER AS month,
       day(c.day)::INTEGER AS day, quarter(c.day)::INTEGER AS quarter,
       count(*) FILTER (kind = 'order') AS orders,
       count(*) FILTER (kind = 'session') AS sessions,
       count(*) FILTER (kind = 'response') AS responses
FROM calendar c FULL JOIN events e ON c.day = CAST(e.moment AS DATE)
GROUP BY c.date_key, c.day
