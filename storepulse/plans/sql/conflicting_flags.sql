-- Zone-hours reported more than once and the order rows they multiply.
WITH r AS (
    SELECT zone, date, hour, count(*) AS flag_rows,
           count(DISTINCT traffic_level) AS traffic_levels, count(DISTINCT weather) AS weathers
    FROM weather_traffic_flags GROUP BY zone, date, hour HAVING count(*) >= 2
), z AS (
    SELECT s.zone, CAST(o.order_time AS DATE) AS date, hour(o.order_time) AS hour, count(*) AS n
    FROM delivery_orders o JOIN dark_stores s ON o.store_id = s.store_id
    GROUP BY 1, 2, 3
)
SELECT r.zone, r.date, r.hour, r.flag_rows, r.traffic_levels, r.weathers,
       CAST(coalesce(z.n, 0) AS BIGINT) AS order_rows
FROM r LEFT JOIN z ON r.zone = z.zone AND r.date = z.date AND r.hour = z.hour
