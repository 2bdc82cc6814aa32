-- Products overstocked at some stores and understocked at others.
WITH s AS (
    SELECT store_id, product_id, CAST(sum(quantity) AS BIGINT) AS total_stocked
    FROM inventory_stock GROUP BY 1, 2
), d AS (
    SELECT o.store_id, i.product_id, CAST(sum(i.quantity) AS BIGINT) AS total_sold
    FROM order_items i JOIN delivery_orders o ON i.order_id = o.order_id GROUP BY 1, 2
), r AS (
    SELECT s.product_id,
           CASE WHEN s.total_stocked IS NULL THEN NULL
                WHEN 10 * s.total_stocked < 9 * coalesce(d.total_sold, 0) THEN 'understocked'
                WHEN 10 * s.total_stocked > 11 * coalesce(d.total_sold, 0) THEN 'overstocked'
                ELSE 'matched' END AS regime
    FROM s LEFT JOIN d ON s.store_id = d.store_id AND s.product_id = d.product_id
    JOIN products p ON p.product_id = s.product_id
), g AS (
    SELECT product_id,
           count(*) FILTER (WHERE regime = 'overstocked') AS overstocked_stores,
           count(*) FILTER (WHERE regime = 'understocked') AS understocked_stores,
           count(*) FILTER (WHERE regime = 'matched') AS matched_stores
    FROM r GROUP BY product_id
)
SELECT g.product_id, p.product_name, g.overstocked_stores, g.understocked_stores, g.matched_stores
FROM g JOIN products p ON p.product_id = g.product_id
WHERE g.overstocked_stores > 0 AND g.understocked_stores > 0
