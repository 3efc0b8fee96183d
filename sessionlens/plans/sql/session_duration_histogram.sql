WITH banded AS (
    SELECT carrier_id, CAST(date_trunc('month', log_date) AS DATE) AS month,
           CASE WHEN duration_s < 1 THEN '0s'
                WHEN duration_s < 60 THEN '<1m'
                WHEN duration_s < 300 THEN '<5m'
                WHEN duration_s < 1800 THEN '<30m'
                WHEN duration_s < 3600 THEN '<60m'
                ELSE '>=60m' END AS band
    FROM session_history
),
bands(band_order, band) AS (
    VALUES (1, '0s'), (2, '<1m'), (3, '<5m'), (4, '<30m'), (5, '<60m'), (6, '>=60m')
),
months AS (SELECT DISTINCT carrier_id, month FROM banded)
SELECT m.carrier_id, m.month, b.band_order::INTEGER AS band_order, b.band,
       (SELECT count(*) FROM banded x
        WHERE x.carrier_id = m.carrier_id AND x.month = m.month AND x.band = b.band)::BIGINT AS sessions
FROM months m CROSS JOIN bands b
