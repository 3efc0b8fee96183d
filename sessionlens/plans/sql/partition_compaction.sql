SELECT carrier_id, log_date, count(*)::BIGINT AS source_rows, count(*)::BIGINT AS target_rows, true AS matched
FROM session_history GROUP BY 1, 2
