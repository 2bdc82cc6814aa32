-- Late-delivery rate per store-hour load bucket, worst first.
WITH o AS (SELECT * FROM delivery_orders WHERE store_id IS NOT NULL),
l AS (
    SELECT store_id, CAST(order_time AS DATE) AS d, hour(order_time) AS h, count(*) AS n
    FROM o GROUP BY 1, 2, 3
), b AS (
    SELECT CASE WHEN l.n <= 5 THEN 'Low (1-5)' WHEN l.n <= 12 THEN 'Medium (6-12)' ELSE 'High (13+)' END AS load_bucket,
           o.actual_delivery_time > o.promised_delivery_time AS late
    FROM o JOIN l ON o.store_id = l.store_id AND CAST(o.order_time AS DATE) = l.d AND hour(o.order_time) = l.h
), g AS (
    SELECT load_bucket, count(*) AS total_orders, count(*) FILTER (WHERE late) AS breached_orders
    FROM b GROUP BY load_bucket
)
SELECT load_bucket, total_orders, breached_orders,
       CAST(((20000 * breached_orders + total_orders) // (2 * total_orders)) * 0.01 AS DECIMAL(12,2)) AS breach_rate_pct
FROM g
ORDER BY breach_rate_pct DESC, load_bucket ASC
