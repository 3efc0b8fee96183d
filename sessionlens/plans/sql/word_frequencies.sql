WITH t AS (SELECT unnest(string_split_regex(text, '[ \t\r\n]+')) AS token FROM profiles WHERE text IS NOT NULL),
c AS (SELECT token, count(*)::BIGINT AS occurrences FROM t WHERE token <> '' GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, token) AS INTEGER) AS rank, token, occurrences
FROM c QUALIFY rank <= 100
