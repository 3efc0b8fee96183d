SELECT carrier_id, log_date AS date, user_id, duration_s, bytes, pageviews FROM session_history
