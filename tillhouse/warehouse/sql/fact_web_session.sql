SELECT session_id, customer_key, date_key, started_at, ended_at, source, device FROM loaded_sessions
