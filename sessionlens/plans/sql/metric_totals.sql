SELECT user_id, sum(bytes)::BIGINT AS total, false AS is_total FROM session_history GROUP BY user_id
UNION ALL
SELECT NULL AS user_id, sum(bytes)::BIGINT AS total, true AS is_total FROM session_history
