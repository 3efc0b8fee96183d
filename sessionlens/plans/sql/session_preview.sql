SELECT CAST(row_number() OVER (ORDER BY session_start, user_id, duration_s, bytes, landing_page, ip,
                                        user_agent) AS INTEGER) AS seq,
       carrier_id, log_date, user_id, session_start, duration_s, bytes, pageviews, landing_page
FROM session_history
QUALIFY seq <= 5
