WITH rows AS (
  SELECT DISTINCT o.*, coalesce(w.traffic_level, 'medium') AS traffic_level, coalesce(w.weather, 'Clear') AS weather
  FROM delivery_orders o LEFT JOIN dark_stores s USING (store_id)
  LEFT JOIN weather_traffic_flags w ON w.zone = s.zone AND w.date = o.order_time::DATE AND w.hour = hour(o.order_time)
  WHERE o.store_id IS NOT NULL AND o.actual_delivery_time IS NOT NULL),
timed AS (SELECT *, (epoch_us(actual_delivery_time) - epoch_us(order_time)) / 60000000.0 AS minutes FROM rows),
compared AS (SELECT *, avg(minutes) OVER (PARTITION BY store_id, traffic_level, weather) AS usual FROM timed)
SELECT rider_id, count(*) AS deliveries, avg(minutes) AS mean_minutes, avg(usual) AS usual_minutes
FROM compared WHERE rider_id IS NOT NULL GROUP BY rider_id
