-- Per store: orders per weekend day relative to orders per weekday, 2026-04-01 to 2026-06-30.
WITH g AS (
    SELECT store_id,
           count(DISTINCT order_id) FILTER (WHERE isodow(order_time) >= 6) AS weekend_orders,
           count(DISTINCT order_id) FILTER (WHERE isodow(order_time) < 6) AS weekday_orders
    FROM delivery_orders
    WHERE store_id IS NOT NULL AND CAST(order_time AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-06-30'
    GROUP BY store_id
)
SELECT store_id, weekend_orders, weekday_orders,
       CASE WHEN weekday_orders > 0 THEN (CAST(weekend_orders AS DOUBLE) / 26.0) / (CAST(weekday_orders AS DOUBLE) / 65.0) END AS uplift
FROM g
