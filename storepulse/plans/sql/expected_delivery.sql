-- Expected delivery time per order row from fixed delay terms (no store effects).
WITH o AS (
    SELECT o.*, s.zone, CAST(o.order_time AS DATE) AS order_date, hour(o.order_time) AS order_hour
    FROM delivery_orders o LEFT JOIN dark_stores s ON o.store_id = s.store_id
), c AS (
    SELECT o.*, coalesce(f.traffic_level, 'medium') AS traffic_level, coalesce(f.weather, 'Clear') AS weather
    FROM o LEFT JOIN weather_traffic_flags f
      ON f.zone = o.zone AND f.date = o.order_date AND f.hour = o.order_hour
), l AS (
    SELECT store_id, CAST(order_time AS DATE) AS d, hour(order_time) AS h, count(*) AS n
    FROM delivery_orders GROUP BY 1, 2, 3
), e AS (
    SELECT c.*, l.n AS concurrent_orders,
           CASE WHEN c.store_id IS NOT NULL AND c.traffic_level IN ('low', 'medium', 'high') THEN
               CAST(greatest(120, 420
                   + CASE c.traffic_level WHEN 'low' THEN 0 WHEN 'medium' THEN 180 ELSE 540 END
                   + CASE WHEN c.weather = 'Rain' THEN 240 ELSE 0 END
                   + 24 * greatest(0, l.n - 15)) AS INTEGER) END AS expected_seconds
    FROM c LEFT JOIN l ON c.store_id IS NOT DISTINCT FROM l.store_id AND c.order_date = l.d AND c.order_hour = l.h
)
SELECT order_id, store_id, order_time, promised_delivery_time, traffic_level, weather,
       CAST(concurrent_orders AS BIGINT) AS concurrent_orders, expected_seconds,
       order_time + to_seconds(expected_seconds) AS expected_delivery_time,
       order_time + to_seconds(expected_seconds) > promised_delivery_time AS expected_breach
FROM e
