SELECT user_id, count(*)::BIGINT AS sessions FROM session_history GROUP BY user_id
