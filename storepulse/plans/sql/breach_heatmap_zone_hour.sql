-- Late-delivery rate per delivery zone and hour of day.
WITH g AS (
    SELECT s.zone, CAST(hour(o.order_time) AS INTEGER) AS order_hour,
           count(*) AS total_orders,
           count(*) FILTER (WHERE o.actual_delivery_time > o.promised_delivery_time) AS breached_orders
    FROM delivery_orders o JOIN dark_stores s ON o.store_id = s.store_id
    GROUP BY 1, 2
)
SELECT zone, order_hour, total_orders, breached_orders,
       CAST(((20000 * breached_orders + total_orders) // (2 * total_orders)) * 0.01 AS DECIMAL(12,2)) AS breach_rate_pct
FROM g
ORDER BY zone, order_hour
