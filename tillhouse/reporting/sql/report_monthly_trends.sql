WITH sales AS (
    SELECT month, coalesce(sum(subtotal), 0)::DECIMAL(22, 2) AS sales
    FROM valid_orders WHERE channel_key = 1 AND province_key = 1 GROUP BY month
),
users AS (SELECT period AS month, active_users FROM {{mart_users_periods}} WHERE year IS NOT NULL),
scores AS (SELECT period AS month, nps FROM {{mart_nps_periods}} WHERE year IS NOT NULL AND channel = 'ONLINE')
SELECT month, sales, active_users, nps FROM sales FULL JOIN users USING (month) FULL JOIN scores USING (month)
