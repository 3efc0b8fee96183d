WITH t AS (SELECT DISTINCT unnest(string_split_regex(text, '[ \t\r\n]+')) AS token
           FROM profiles WHERE text IS NOT NULL)
SELECT t.token, r.rule_id, r.keyword, r.interest
FROM t JOIN interest_rules r ON r.method = 'exact' AND r.keyword = t.token
WHERE t.token <> ''
