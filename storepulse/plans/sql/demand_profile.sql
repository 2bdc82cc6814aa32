-- Share of distinct orders per hour band and weekend flag.
WITH g AS (
    SELECT CASE WHEN hour(order_time) IN (12, 13, 18, 19, 20, 21) THEN 'peak'
                WHEN hour(order_time) IN (8, 9, 10, 11, 14, 15, 16, 17, 22) THEN 'shoulder'
                ELSE 'quiet' END AS hour_band,
           isodow(order_time) >= 6 AS is_weekend,
           count(DISTINCT order_id) AS orders
    FROM delivery_orders GROUP BY 1, 2
)
SELECT hour_band, is_weekend, orders, CAST(orders AS DOUBLE) / sum(orders) OVER () AS order_share FROM g
