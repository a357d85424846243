WITH windows AS (SELECT day, unnest([7, 30]) AS window_days FROM calendar),
window_days AS (SELECT *, day - unnest(range(window_days))::INTEGER AS included FROM windows)
SELECT w.day, window_days, count(DISTINCT customer_key) AS identified,
       count(session_id) - count(customer_key) AS anonymous,
       identified + anonymous AS active_users
FROM window_days w LEFT JOIN loaded_sessions s ON s.day = included
GROUP BY w.day, window_days
