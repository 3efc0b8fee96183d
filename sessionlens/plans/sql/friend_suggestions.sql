WITH friends AS (
    SELECT src AS a, dst AS b FROM friendships WHERE src <> dst
    UNION
    SELECT dst, src FROM friendships WHERE src <> dst
), common AS (
    SELECT x.b AS user_id, y.b AS suggested_id, count(*) AS common_friends
    FROM friends x JOIN friends y ON x.a = y.a AND x.b <> y.b
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY common_friends DESC, suggested_id) AS position
    FROM common ANTI JOIN friends ON user_id = a AND suggested_id = b
)
SELECT user_id, CAST(position AS INTEGER) AS position, suggested_id, common_friends
FROM ranked
WHERE position <= 10
