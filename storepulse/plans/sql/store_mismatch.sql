-- Per store: stocked pairs and the plain mean of their absolute surplus percentages.
-- Each term is kept in units of 1e-12 percent (rounded), summed exactly, then rounded to 2 places.
WITH s AS (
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
), g AS (
    SELECT store_id, count(*) AS pairs, sum(v) AS total, count(v) AS k FROM m GROUP BY store_id
)
SELECT store_id, pairs,
       CASE WHEN k > 0 THEN CAST(CAST((2 * total + k * CAST(10000000000 AS HUGEINT)) // (2 * k * CAST(10000000000 AS HUGEINT)) AS BIGINT) * 0.01 AS DECIMAL(12,2)) END AS avg_mismatch_pct
FROM g
