-- Late-delivery rate per traffic level at the order's zone, date and hour.
WITH m AS (
    SELECT f.traffic_level, o.actual_delivery_time > o.promised_delivery_time AS late
    FROM delivery_orders o
    JOIN dark_stores s ON o.store_id = s.store_id
    JOIN weather_traffic_flags f
      ON f.zone = s.zone AND f.date = CAST(o.order_time AS DATE) AND f.hour = hour(o.order_time)
), g AS (
    SELECT traffic_level, count(*) AS total_orders, count(*) FILTER (WHERE late) AS breached_orders
    FROM m GROUP BY traffic_level
)
SELECT traffic_level, total_orders, breached_orders,
       CAST(((20000 * breached_orders + total_orders) // (2 * total_orders)) * 0.01 AS DECIMAL(12,2)) AS breach_rate_pct
FROM g
ORDER BY breach_rate_pct DESC, traffic_level ASC NULLS LAST
