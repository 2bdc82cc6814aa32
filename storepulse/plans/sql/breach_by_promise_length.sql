-- Late-delivery rate per promised window length in whole minutes.
WITH g AS (
    SELECT CAST(floor((epoch(promised_delivery_time) - epoch(order_time)) / 60) AS BIGINT) AS promise_minutes,
           count(*) AS total_orders,
           count(*) FILTER (WHERE actual_delivery_time > promised_delivery_time) AS breached_orders
    FROM delivery_orders GROUP BY 1
)
SELECT promise_minutes, total_orders, breached_orders,
       CAST(((20000 * breached_orders + total_orders) // (2 * total_orders)) * 0.01 AS DECIMAL(12,2)) AS breach_rate_pct
FROM g ORDER BY promise_minutes ASC NULLS LAST
