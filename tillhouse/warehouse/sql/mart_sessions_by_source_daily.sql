SELECT date_key, source, count(*) AS sessions FROM loaded_sessions GROUP BY ALL
