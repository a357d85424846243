SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'dim_product', count(*) FROM product
UNION ALL SELECT 'dim_store', count(*) FROM store
UNION ALL SELECT 'dim_province', count(*) FROM province
UNION ALL SELECT 'dim_channel', count(*) FROM channels
UNION ALL SELECT 'dim_date', count(*) FROM calendar
UNION ALL SELECT 'fact_order', count(*) FROM loaded_orders
UNION ALL SELECT 'fact_order_item', count(*) FROM loaded_lines
UNION ALL SELECT 'fact_payment', count(*) FROM {{fact_payment}}
UNION ALL SELECT 'fact_shipment', count(*) FROM {{fact_shipment}}
UNION ALL SELECT 'fact_web_session', count(*) FROM loaded_sessions
UNION ALL SELECT 'fact_nps_response', count(*) FROM loaded_responses
UNION ALL SELECT 'mart_sales_daily', count(*) FROM {{mart_sales_daily}}
UNION ALL SELECT 'mart_product_sales_daily', count(*) FROM {{mart_product_sales_daily}}
UNION ALL SELECT 'mart_ticket_periods', count(*) FROM {{mart_ticket_periods}}
UNION ALL SELECT 'mart_nps_periods', count(*) FROM {{mart_nps_periods}}
UNION ALL SELECT 'mart_users_periods', count(*) FROM {{mart_users_periods}}
UNION ALL SELECT 'mart_sessions_by_source_daily', count(*) FROM {{mart_sessions_by_source_daily}}
