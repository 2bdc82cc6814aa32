WITH f AS (
  SELECT flag_id, date, hour, lower(regexp_replace(zone, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS z,
         lower(regexp_replace(traffic_level, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS t,
         lower(regexp_replace(weather, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS w
  FROM weather_traffic_flags),
traffic AS (SELECT z, date, hour, t FROM f WHERE t IN ('low', 'medium', 'high')
            QUALIFY row_number() OVER (PARTITION BY z, date, hour ORDER BY flag_id DESC, t DESC) = 1),
weather AS (SELECT z, date, hour, upper(w[1]) || w[2:] AS w FROM f WHERE w IN ('clear', 'rain', 'cloudy')
            QUALIFY row_number() OVER (PARTITION BY z, date, hour ORDER BY flag_id DESC, w DESC) = 1),
zones AS (SELECT DISTINCT zone, lower(regexp_replace(zone, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS z FROM dark_stores WHERE zone IS NOT NULL),
grid AS (SELECT zone, z, d::DATE AS date, h::INTEGER AS hour
         FROM zones, generate_series(DATE '2026-04-01', DATE '2026-06-30', INTERVAL 1 DAY) a(d), generate_series(0, 23) b(h))
SELECT zone, date, hour, coalesce(t, 'medium') AS traffic_level, coalesce(w, 'Clear') AS weather
FROM grid LEFT JOIN traffic USING (z, date, hour) LEFT JOIN weather USING (z, date, hour)
