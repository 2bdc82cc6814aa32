-- Per store: mean of the rounded breach rate and rounded average mismatch, worst first.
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
