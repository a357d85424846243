WITH cells AS (
    SELECT 'dim_customer' AS table_name, customer_key FROM customer_keys
    UNION ALL BY NAME SELECT 'dim_product' AS table_name FROM product
    UNION ALL BY NAME SELECT 'dim_store' AS table_name FROM store
    UNION ALL BY NAME SELECT 'dim_province' AS table_name FROM province
    UNION ALL BY NAME SELECT 'dim_channel' AS table_name FROM channels
    UNION ALL BY NAME SELECT 'dim_date' AS table_name, date_key FROM calendar
    UNION ALL BY NAME SELECT 'fact_order' AS table_name, date_key, total_amount AS amount, customer_key, status
        FROM loaded_orders
    UNION ALL BY NAME SELECT 'fact_order_item' AS table_name, date_key, line_total AS amount, customer_key,
        order_status AS status FROM loaded_lines
    UNION ALL BY NAME SELECT 'fact_payment' AS table_name, payment_date_key AS date_key, amount, customer_key
        FROM {{fact_payment}}
    UNION ALL BY NAME SELECT 'fact_shipment' AS table_name, shipped_date_key AS date_key, customer_key
        FROM {{fact_shipment}}
    UNION ALL BY NAME SELECT 'fact_web_session' AS table_name, date_key, customer_key FROM loaded_sessions
    UNION ALL BY NAME SELECT 'fact_nps_response' AS table_name, date_key, customer_key FROM loaded_responses
    UNION ALL BY NAME SELECT 'mart_sales_daily' AS table_name, date_key, sales_gross AS amount FROM {{mart_sales_daily}}
    UNION ALL BY NAME SELECT 'mart_product_sales_daily' AS table_name, date_key, sales AS amount
        FROM {{mart_product_sales_daily}}
    UNION ALL BY NAME SELECT 'mart_ticket_periods' AS table_name, period, sales AS amount FROM {{mart_ticket_periods}}
    UNION ALL BY NAME SELECT 'mart_nps_periods' AS table_name, period FROM {{mart_nps_periods}}
    UNION ALL BY NAME SELECT 'mart_users_periods' AS table_name, period FROM {{mart_users_periods}}
    UNION ALL BY NAME SELECT 'mart_sessions_by_source_daily' AS table_name, date_key
        FROM {{mart_sessions_by_source_daily}}
)
SELECT table_name, coalesce(cells.period, month) AS period, count(*) AS row_count,
       sum(amount)::DECIMAL(22, 2) AS amount,
       CASE WHEN table_name LIKE 'fact%' OR table_name = 'dim_customer' THEN count(DISTINCT customer_key) END
           AS customers,
       CASE WHEN table_name LIKE 'fact_order%' THEN count(*) FILTER (status IN ('PAID', 'FULFILLED')) END AS sold
FROM cells LEFT JOIN calendar USING (date_key)
GROUP BY 1, 2
