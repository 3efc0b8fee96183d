SELECT carrier_id, CAST(date_trunc('month', log_date) AS DATE) AS month, count(*)::BIGINT AS sessions
FROM session_history GROUP BY 1, 2
