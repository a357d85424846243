SELECT * FROM {{kpi_active_users_daily}}
