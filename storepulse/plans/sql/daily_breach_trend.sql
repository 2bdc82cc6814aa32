-- Late-delivery rate per order date.
WITH g AS (
    SELECT CAST(order_time AS DATE) AS order_date,
           count(*) AS total_orders,
           count(*) FILTER (WHERE actual_delivery_time > promised_delivery_time) AS breached_orders
    FROM delivery_orders
    GROUP BY 1
)
SELECT order_date, total_orders, breached_orders,
       CAST(((20000 * breached_orders + total_orders) // (2 * total_orders)) * 0.01 AS DECIMAL(12,2)) AS breach_rate_pct
FROM g
ORDER BY order_date
