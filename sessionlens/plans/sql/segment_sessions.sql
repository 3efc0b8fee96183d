SELECT carrier_id, log_date, user_id, session_start, duration_s, bytes, pageviews, landing_page,
       user_agent, ip
FROM session_history
WHERE user_id IN (SELECT user_id FROM segment_members)
