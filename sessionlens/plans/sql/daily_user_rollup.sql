SELECT user_id, CAST(session_start AS DATE) AS day, min(session_start) AS session_start,
       sum(duration_s)::BIGINT AS duration_s, sum(bytes)::BIGINT AS bytes, sum(pageviews)::BIGINT AS pageviews,
       first(landing_page ORDER BY session_start, duration_s, landing_page, ip, user_agent) AS landing_page,
       sum(pv_inbox)::BIGINT AS pv_inbox, sum(pv_mymedia)::BIGINT AS pv_mymedia,
       sum(pv_conversaciones)::BIGINT AS pv_conversaciones, sum(pv_activities)::BIGINT AS pv_activities,
       sum(pv_home)::BIGINT AS pv_home, sum(pv_friends)::BIGINT AS pv_friends, sum(pv_info)::BIGINT AS pv_info,
       sum(pv_media)::BIGINT AS pv_media, sum(pv_upload)::BIGINT AS pv_upload, sum(pv_avatar)::BIGINT AS pv_avatar,
       sum(pv_publish)::BIGINT AS pv_publish, sum(pv_help)::BIGINT AS pv_help,
       first(user_agent ORDER BY session_start, duration_s, landing_page, ip, user_agent) AS user_agent,
       first(ip ORDER BY session_start, duration_s, landing_page, ip, user_agent) AS ip
FROM session_history GROUP BY 1, 2
