WITH s AS (SELECT * FROM session_history WHERE user_id IN (SELECT user_id FROM segment_members)),
a AS (SELECT count(*)::BIGINT AS n, sum(duration_s)::BIGINT AS d, sum(bytes)::BIGINT AS b,
             sum(pageviews)::BIGINT AS p FROM s)
SELECT n AS sessions,
       CASE WHEN n > 0 THEN d // n END AS avg_duration_s,
       CASE WHEN n > 0 THEN round((d // n) / 60.0, 2) END AS avg_minutes,
       CASE WHEN n > 0 THEN b // n END AS avg_bytes,
       CASE WHEN n > 0 THEN p // n END AS avg_pageviews
FROM a
