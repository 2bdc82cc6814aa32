-- Distinct order rows delivered more than ten minutes after the promise.
SELECT order_id, store_id, promised_delivery_time, actual_delivery_time,
       CAST(epoch_us(actual_delivery_time) - epoch_us(promised_delivery_time) AS DOUBLE) / 60000000.0 AS minutes_late
FROM (SELECT DISTINCT * FROM delivery_orders)
WHERE epoch_us(actual_delivery_time) - epoch_us(promised_delivery_time) > 600000000
