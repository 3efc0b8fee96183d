WITH c AS (SELECT user_id, count(*)::BIGINT AS sessions FROM session_history GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, user_id) AS INTEGER) AS rank, user_id, sessions
FROM c QUALIFY rank <= 10
