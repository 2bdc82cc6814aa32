-- Order rows per store, date and clock hour.
SELECT store_id, CAST(order_time AS DATE) AS order_date, CAST(hour(order_time) AS INTEGER) AS order_hour,
       count(*) AS concurrent_orders
FROM delivery_orders
GROUP BY 1, 2, 3
