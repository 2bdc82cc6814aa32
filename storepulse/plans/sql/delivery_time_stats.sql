-- Per store: delivered rows and least, mean and greatest delivery minutes.
WITH d AS (
    SELECT store_id, epoch_us(actual_delivery_time) - epoch_us(order_time) AS us
    FROM delivery_orders WHERE actual_delivery_time IS NOT NULL
)
SELECT store_id, count(*) AS delivered,
       CAST(min(us) AS DOUBLE) / 60000000.0 AS min_minutes,
       CAST(sum(us) AS DOUBLE) / (CAST(count(*) AS DOUBLE) * 60000000.0) AS avg_minutes,
       CAST(max(us) AS DOUBLE) / 60000000.0 AS max_minutes
FROM d GROUP BY store_id
