SELECT t.user_id, d.raw
FROM (SELECT DISTINCT user_id FROM session_history) t
LEFT JOIN (SELECT DISTINCT token, raw FROM pseudonym_store WHERE kind = 'user') d ON d.token = t.user_id
