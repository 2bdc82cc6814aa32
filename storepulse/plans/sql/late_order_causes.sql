WITH load AS (SELECT store_id, order_time::DATE AS d, hour(order_time) AS h, count(*) AS n FROM delivery_orders GROUP BY ALL),
rows AS (
  SELECT DISTINCT o.*, coalesce(f.traffic_level, 'medium') AS traffic, coalesce(f.weather, 'Clear') AS weather, l.n
  FROM delivery_orders o LEFT JOIN dark_stores s USING (store_id)
  LEFT JOIN weather_traffic_flags f ON f.zone = s.zone AND f.date = o.order_time::DATE AND f.hour = hour(o.order_time)
  JOIN load l ON l.store_id = o.store_id AND l.d = o.order_time::DATE AND l.h = hour(o.order_time)
  WHERE o.actual_delivery_time > o.promised_delivery_time),
delays AS (
  SELECT store_id, epoch_us(actual_delivery_time) - epoch_us(promised_delivery_time) AS late,
         CASE traffic WHEN 'low' THEN 0 WHEN 'medium' THEN 180 ELSE 540 END * 1000000 AS t,
         CASE WHEN weather = 'Rain' THEN 240 ELSE 0 END * 1000000 AS r, 24 * greatest(0, n - 15) * 1000000 AS c
  FROM rows WHERE traffic IN ('low', 'medium', 'high'))
SELECT store_id, count(*) AS late_orders, count(*) FILTER (WHERE late <= t) AS by_traffic, count(*) FILTER (WHERE late <= r) AS by_rain,
       count(*) FILTER (WHERE late <= c) AS by_crowding, count(*) FILTER (WHERE late > greatest(t, r, c) AND late <= t + r + c) AS by_combination,
       count(*) FILTER (WHERE late > t + r + c) AS unexplained
FROM delays GROUP BY store_id
