SELECT CAST(session_start AS DATE) AS date, count(*)::BIGINT AS num_sessions
FROM session_history GROUP BY 1 ORDER BY 1
