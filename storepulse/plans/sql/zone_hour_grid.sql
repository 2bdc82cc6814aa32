-- Every zone, date and hour of the period with its daypart and condition-row count.
WITH z AS (SELECT DISTINCT zone FROM dark_stores WHERE zone IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(DATE '2026-04-01', DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS date),
h AS (SELECT CAST(unnest(range(0, 24)) AS INTEGER) AS hour),
c AS (SELECT zone, date, hour, count(*) AS n FROM weather_traffic_flags GROUP BY 1, 2, 3)
SELECT z.zone, d.date, h.hour,
       CASE WHEN h.hour IN (12, 13, 18, 19, 20, 21) THEN 'peak'
            WHEN h.hour BETWEEN 0 AND 5 THEN 'night' ELSE 'normal' END AS daypart,
       CAST(coalesce(c.n, 0) AS BIGINT) AS flag_rows
FROM z CROSS JOIN d CROSS JOIN h
LEFT JOIN c ON c.zone = z.zone AND c.date = d.date AND c.hour = h.hour
