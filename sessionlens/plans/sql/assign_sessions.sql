WITH rq AS (
WITH s AS (SELECT file_name, string_split(line, chr(9)) AS f FROM archive_lines),
t AS (
  SELECT file_name, f FROM s
  WHERE len(f) = 7
    AND regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL)
SELECT file_name,
       nullif(regexp_extract(file_name, '^([A-Za-z]+)-', 1), '') AS iso,
       CAST(try_strptime(regexp_extract(file_name, 'requests-([0-9]{8})', 1), '%Y%m%d') AS DATE) AS log_date,
       f[1] AS user_id,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(f[2] AS BIGINT)) AS ts,
       CAST(f[3] AS INTEGER) AS status, CAST(f[4] AS BIGINT) AS bytes,
       f[5] AS ip, f[6] AS user_agent, f[7] AS path
FROM t
),
sg AS (SELECT *, string_split(split_part(path, '?', 1), '/') AS segs FROM rq),
pc AS (
  SELECT *, CASE WHEN starts_with(segs[2], 'profile') AND segs[4] IS NOT NULL THEN segs[4] ELSE segs[2] END AS p0 FROM sg),
pg AS (
  SELECT *, CASE WHEN p0 <> '' AND p0 NOT IN ('static', 'healthcheck', 'favicon.ico', 'ga', 'facebook', 'twitter', 'proxy', 'apple-touch-icon-57x57.png', 'apple-touch-icon-72x72.png', 'apple-touch-icon-114x114.png', 'apple-touch-icon-144x144.png') THEN p0 END AS page FROM pc),
o AS (
  SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts, path, ip, user_agent) AS prev FROM pg),
n AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch(ts) - epoch(prev) > 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ts, path, ip, user_agent
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS session_seq
  FROM o)
SELECT user_id, ts, status, bytes, ip, user_agent, path, session_seq FROM n
