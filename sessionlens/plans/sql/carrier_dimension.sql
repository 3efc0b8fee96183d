WITH c AS (
  SELECT lower(trim(iso)) AS iso, trim(oid) AS carrier_id, nullif(trim(name), '') AS name FROM carriers),
k AS (SELECT * FROM c WHERE iso IS NOT NULL AND iso <> '' AND iso <> 'iso' AND NOT starts_with(iso, '#'))
SELECT iso, min(carrier_id) AS carrier_id, min(name) AS name
FROM k GROUP BY iso HAVING count(DISTINCT carrier_id) = 1
