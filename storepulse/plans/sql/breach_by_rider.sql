-- Late-delivery rate per rider, worst first.
WITH g AS (
    SELECT rider_id,
           count(*) AS total_orders,
           count(*) FILTER (WHERE actual_delivery_time > promised_delivery_time) AS breached_orders
    FROM delivery_orders
    GROUP BY rider_id
)
SELECT rider_id, total_orders, breached_orders,
       CAST(((20000 * breached_orders + total_orders) // (2 * total_orders)) * 0.01 AS DECIMAL(12,2)) AS breach_rate_pct
FROM g
ORDER BY breach_rate_pct DESC, rider_id ASC NULLS LAST
