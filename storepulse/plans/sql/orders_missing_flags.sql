-- Per store: order rows without a condition record for their zone, date and hour.
WITH o AS (
    SELECT o.store_id,
           EXISTS (SELECT 1 FROM weather_traffic_flags f
                   WHERE f.zone = s.zone AND f.date = CAST(o.order_time AS DATE)
                     AND f.hour = hour(o.order_time)) AS has_flag
    FROM delivery_orders o LEFT JOIN dark_stores s ON o.store_id = s.store_id
)
SELECT store_id, count(*) AS order_rows,
       count(*) FILTER (WHERE NOT has_flag) AS rows_without_flag,
       CAST(count(*) FILTER (WHERE NOT has_flag) AS DOUBLE) / count(*) AS missing_share
FROM o GROUP BY store_id
