WITH t AS (SELECT user_id, sum(pageviews)::BIGINT AS total_pageviews FROM session_history GROUP BY user_id),
r AS (SELECT user_id, total_pageviews,
             CAST(row_number() OVER (ORDER BY total_pageviews DESC, user_id) AS INTEGER) AS user_rank
      FROM t WHERE total_pageviews >= 0)
SELECT r.user_rank, h.user_id, r.total_pageviews, h.session_start, h.duration_s, h.bytes, h.pageviews,
       h.landing_page
FROM session_history h JOIN r USING (user_id)
ORDER BY r.user_rank, h.session_start, h.duration_s
