WITH m AS (SELECT DISTINCT user_id FROM segment_members),
a AS (SELECT count(*)::BIGINT AS seg,
             count(*) FILTER (WHERE user_id IN (SELECT user_id FROM session_history))::BIGINT AS act
      FROM m)
SELECT seg AS segment_users, act AS active_users,
       CASE WHEN seg > 0 THEN 100.0 * act / seg END AS coverage_pct
FROM a
