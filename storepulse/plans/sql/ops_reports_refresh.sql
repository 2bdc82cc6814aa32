-- Rows written per refreshed report: the row count of each of the six reports.
SELECT 'breach_by_store' AS report, count(*) AS rows_written FROM (
WITH g AS (
    SELECT store_id,
           count(*) AS total_orders,
           count(*) FILTER (WHERE actual_delivery_time > promised_delivery_time) AS breached_orders
    FROM delivery_orders
    GROUP BY store_id
)
SELECT store_id, total_orders, breached_orders,
       CAST(((20000 * breached_orders + total_orders) // (2 * total_orders)) * 0.01 AS DECIMAL(12,2)) AS breach_rate_pct
FROM g
ORDER BY breach_rate_pct DESC, store_id ASC NULLS LAST
)
UNION ALL
SELECT 'breach_by_traffic' AS report, count(*) AS rows_written FROM (
WITH m AS (
    SELECT f.traffic_level, o.actual_delivery_time > o.promised_delivery_time AS late
    FROM delivery_orders o
    JOIN dark_stores s ON o.store_id = s.store_id
    JOIN weather_traffic_flags f
      ON f.zone = s.zone AND f.date = CAST(o.order_time AS DATE) AND f.hour = hour(o.order_time)
), g AS (
    SELECT traffic_level, count(*) AS total_orders, count(*) FILTER (WHERE late) AS breached_orders
    FROM m GROUP BY traffic_level
)
SELECT traffic_level, total_orders, breached_orders,
       CAST(((20000 * breached_orders + total_orders) // (2 * total_orders)) * 0.01 AS DECIMAL(12,2)) AS breach_rate_pct
FROM g
ORDER BY breach_rate_pct DESC, traffic_level ASC NULLS LAST
)
UNION ALL
SELECT 'breach_by_load' AS report, count(*) AS rows_written FROM (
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
)
UNION ALL
SELECT 'top_overstocked' AS report, count(*) AS rows_written FROM (
WITH s AS (
    SELECT store_id, product_id, CAST(sum(quantity) AS BIGINT) AS total_stocked
    FROM inventory_stock GROUP BY 1, 2
), d AS (
    SELECT o.store_id, i.product_id, CAST(sum(i.quantity) AS BIGINT) AS total_sold
    FROM order_items i JOIN delivery_orders o ON i.order_id = o.order_id GROUP BY 1, 2
), m AS (
    SELECT s.store_id, s.product_id, p.product_name, p.category, s.total_stocked,
           CAST(coalesce(d.total_sold, 0) AS BIGINT) AS total_sold
    FROM s LEFT JOIN d ON s.store_id = d.store_id AND s.product_id = d.product_id
    JOIN products p ON p.product_id = s.product_id
)
SELECT store_id, product_id, product_name, category, total_stocked, total_sold,
       total_stocked - total_sold AS surplus_units,
       CASE WHEN total_stocked <> 0 THEN CAST(
           sign(total_stocked - total_sold) * sign(total_stocked)
           * ((20000 * abs(total_stocked - total_sold) + abs(total_stocked)) // (2 * abs(total_stocked))) * 0.01
           AS DECIMAL(12,2)) END AS surplus_pct
FROM m
ORDER BY surplus_pct DESC NULLS FIRST, store_id, product_id
LIMIT 20
)
UNION ALL
SELECT 'top_understocked' AS report, count(*) AS rows_written FROM (
WITH s AS (
    SELECT store_id, product_id, CAST(sum(quantity) AS BIGINT) AS total_stocked
    FROM inventory_stock GROUP BY 1, 2
), d AS (
    SELECT o.store_id, i.product_id, CAST(sum(i.quantity) AS BIGINT) AS total_sold
    FROM order_items i JOIN delivery_orders o ON i.order_id = o.order_id GROUP BY 1, 2
), m AS (
    SELECT s.store_id, s.product_id, p.product_name, p.category, s.total_stocked,
           CAST(coalesce(d.total_sold, 0) AS BIGINT) AS total_sold
    FROM s LEFT JOIN d ON s.store_id = d.store_id AND s.product_id = d.product_id
    JOIN products p ON p.product_id = s.product_id
)
SELECT store_id, product_id, product_name, category, total_stocked, total_sold,
       total_stocked - total_sold AS surplus_units,
       CASE WHEN total_stocked <> 0 THEN CAST(
           sign(total_stocked - total_sold) * sign(total_stocked)
           * ((20000 * abs(total_stocked - total_sold) + abs(total_stocked)) // (2 * abs(total_stocked))) * 0.01
           AS DECIMAL(12,2)) END AS surplus_pct
FROM m
ORDER BY surplus_pct ASC NULLS LAST, store_id, product_id
LIMIT 20
)
UNION ALL
SELECT 'store_health' AS report, count(*) AS rows_written FROM (
WITH sla AS (
    SELECT store_id, count(*) AS t,
           count(*) FILTER (WHERE actual_delivery_time > promised_delivery_time) AS b
    FROM delivery_orders WHERE store_id IS NOT NULL GROUP BY store_id
), s AS (
    SELECT store_id, product_id, CAST(sum(quantity) AS BIGINT) AS total_stocked
    FROM inventory_stock GROUP BY 1, 2
), d AS (
    SELECT o.store_id, i.product_id, CAST(sum(i.quantity) AS BIGINT) AS total_sold
    FROM order_items i JOIN delivery_orders o ON i.order_id = o.order_id GROUP BY 1, 2
), m AS (
    SELECT s.store_id,
           CASE WHEN s.total_stocked <> 0 THEN
               (2 * CAST(100000000000000 AS HUGEINT) * abs(s.total_stocked - coalesce(d.total_sold, 0)) + abs(s.total_stocked))
               // (2 * abs(s.total_stocked)) END AS v
    FROM s LEFT JOIN d ON s.store_id = d.store_id AND s.product_id = d.product_id
), inv AS (
    SELECT store_id,
           CASE WHEN count(v) > 0 THEN CAST((2 * sum(v) + count(v) * CAST(10000000000 AS HUGEINT))
                // (2 * count(v) * CAST(10000000000 AS HUGEINT)) AS BIGINT) END AS mh
    FROM m GROUP BY store_id
), j AS (
    SELECT sla.store_id, (20000 * sla.b + sla.t) // (2 * sla.t) AS bh, inv.mh
    FROM sla JOIN inv ON sla.store_id = inv.store_id
)
SELECT store_id,
       CAST(bh * 0.01 AS DECIMAL(12,2)) AS breach_rate_pct,
       CAST(mh * 0.01 AS DECIMAL(12,2)) AS avg_mismatch_pct,
       CAST(((bh + mh + 1) // 2) * 0.01 AS DECIMAL(12,2)) AS health_score_penalty
FROM j
ORDER BY health_score_penalty DESC NULLS FIRST, store_id
)
