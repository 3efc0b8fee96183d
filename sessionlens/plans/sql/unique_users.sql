SELECT count(DISTINCT user_id)::BIGINT AS users FROM session_history
