WITH c AS (
  SELECT lower(trim(iso)) AS iso, trim(oid) AS carrier_id FROM carriers),
k AS (SELECT * FROM c WHERE iso IS NOT NULL AND iso <> '' AND iso <> 'iso' AND NOT starts_with(iso, '#')),
dim AS (SELECT iso, min(carrier_id) AS carrier_id FROM k GROUP BY iso HAVING count(DISTINCT carrier_id) = 1),
l AS (
  SELECT file_name, line,
         nullif(lower(regexp_extract(file_name, '^([A-Za-z]+)-', 1)), '') AS iso,
         CAST(try_strptime(regexp_extract(file_name, 'access\.log-([0-9]{8})', 1), '%Y%m%d') AS DATE) AS log_date
  FROM access_lines
  WHERE regexp_matches(line, '[^ \t\r\n]') AND regexp_matches(file_name, '^[A-Za-z]+-.*access'))
SELECT l.file_name, l.line, l.iso, dim.carrier_id, l.log_date
FROM l JOIN dim USING (iso) WHERE l.log_date IS NOT NULL
