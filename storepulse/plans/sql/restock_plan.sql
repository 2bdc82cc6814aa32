-- Restock batches for every store and product from 2026-04-01 over 90 days, cover 1, gaps 3 and 14.
WITH d AS (
    SELECT o.store_id, i.product_id, CAST(sum(i.quantity) AS BIGINT) AS total_sold, true AS seen
    FROM order_items i JOIN delivery_orders o ON i.order_id = o.order_id GROUP BY 1, 2
), g AS (
    SELECT s.store_id, p.product_id,
           CASE WHEN coalesce(p.shelf_life_days <= 10, false) THEN 3 ELSE 14 END AS gap,
           CASE WHEN d.seen IS NULL THEN 30 ELSE coalesce(d.total_sold, 0) END AS demand
    FROM dark_stores s CROSS JOIN products p
    LEFT JOIN d ON d.store_id = s.store_id AND d.product_id = p.product_id
), b AS (
    SELECT store_id, product_id, gap, greatest(1, 90 // gap) AS batches, demand FROM g
), r AS (
    SELECT store_id, product_id,
           CAST(greatest(5, floor(CAST(demand AS DOUBLE) / batches)) AS BIGINT) AS quantity,
           DATE '2026-04-01' + CAST(i * gap AS INTEGER) AS stock_in_date
    FROM b, unnest(range(0, batches)) AS t(i)
), f AS (
    SELECT * FROM r WHERE stock_in_date <= DATE '2026-04-01' + 90
)
SELECT row_number() OVER (ORDER BY store_id, product_id, stock_in_date) AS stock_id,
       store_id, product_id, stock_in_date, quantity,
       'B' || CAST(row_number() OVER (ORDER BY store_id, product_id, stock_in_date) AS VARCHAR) AS batch_id
FROM f
