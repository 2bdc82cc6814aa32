-- Distinct orders and late orders per rider and day.
SELECT rider_id, CAST(order_time AS DATE) AS order_date,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (WHERE actual_delivery_time > promised_delivery_time) AS late_orders
FROM delivery_orders WHERE rider_id IS NOT NULL
GROUP BY 1, 2
