WITH l AS (
  SELECT file_name, line,
         nullif(lower(regexp_extract(file_name, '^([A-Za-z]+)-', 1)), '') AS iso,
         CAST(try_strptime(regexp_extract(file_name, 'access\.log-([0-9]{8})', 1), '%Y%m%d') AS DATE) AS log_date
  FROM access_lines
  WHERE regexp_matches(line, '[^ \t\r\n]') AND regexp_matches(file_name, '^[A-Za-z]+-.*access'))
SELECT file_name, line, iso, log_date FROM l WHERE iso IS NOT NULL AND log_date IS NOT NULL
