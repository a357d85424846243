WITH users AS {{mart_users_periods}}, scores AS (SELECT * FROM {{mart_nps_periods}} WHERE channel = 'Todos los canales')
SELECT 'cards' AS panel, 'sales' AS item, coalesce(sum(total_amount), 0)::DOUBLE AS value FROM valid_orders
UNION ALL SELECT 'cards', 'orders', count(*) FROM valid_orders
UNION ALL SELECT 'cards', 'avg_ticket', sum(total_amount)::DOUBLE / count(*) FROM valid_orders
UNION ALL SELECT 'cards', 'active_users', active_users FROM users WHERE year IS NULL
UNION ALL SELECT 'cards', 'nps', nps FROM scores WHERE year IS NULL
UNION ALL SELECT 'sales_monthly', month, coalesce(sum(total_amount), 0) FROM valid_orders GROUP BY month
UNION ALL SELECT 'sales_by_province', coalesce(province_key::VARCHAR, 'sin-provincia'), coalesce(sum(total_amount), 0)
          FROM valid_orders GROUP BY province_key
UNION ALL SELECT 'product_ranking', product_key::VARCHAR, sum(line_total) FROM valid_lines GROUP BY product_key
UNION ALL SELECT 'users_monthly', period, active_users FROM users WHERE year IS NOT NULL
UNION ALL SELECT 'nps_monthly', period, nps FROM scores WHERE year IS NOT NULL
UNION ALL SELECT 'nps_distribution', segment, pct FROM {{report_nps_distribution}}
          WHERE period = 'Todo el período' AND channel = 'Todos los canales'
