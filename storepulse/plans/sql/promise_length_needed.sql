SELECT o.store_id, f.traffic_level, count(*) AS delivered_orders,
       quantile_disc(greatest(0, CAST(ceil(date_diff('microsecond', o.order_time, o.actual_delivery_time)
                                           / 60000000.0) AS BIGINT)), 0.9) AS promise_minutes
FROM delivery_orders o
JOIN dark_stores s ON s.store_id = o.store_id
JOIN weather_traffic_flags f
  ON f.zone = s.zone AND f.date = CAST(o.order_time AS DATE) AND f.hour = hour(o.order_time)
WHERE o.actual_delivery_time IS NOT NULL
GROUP BY o.store_id, f.traffic_level
