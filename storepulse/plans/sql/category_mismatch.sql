-- Stocked pairs per product category by stock regime.
WITH s AS (
    SELECT store_id, product_id, CAST(sum(quantity) AS BIGINT) AS total_stocked
    FROM inventory_stock GROUP BY 1, 2
), d AS (
    SELECT o.store_id, i.product_id, CAST(sum(i.quantity) AS BIGINT) AS total_sold
    FROM order_items i JOIN delivery_orders o ON i.order_id = o.order_id GROUP BY 1, 2
), r AS (
    SELECT p.category,
           CASE WHEN s.total_stocked IS NULL THEN NULL
                WHEN 10 * s.total_stocked < 9 * coalesce(d.total_sold, 0) THEN 'understocked'
                WHEN 10 * s.total_stocked > 11 * coalesce(d.total_sold, 0) THEN 'overstocked'
                ELSE 'matched' END AS regime
    FROM s LEFT JOIN d ON s.store_id = d.store_id AND s.product_id = d.product_id
    JOIN products p ON p.product_id = s.product_id
)
SELECT category, count(*) AS pairs,
       count(*) FILTER (WHERE regime = 'overstocked') AS overstocked,
       count(*) FILTER (WHERE regime = 'understocked') AS understocked,
       count(*) FILTER (WHERE regime = 'matched') AS matched,
       count(*) FILTER (WHERE regime IS NULL) AS unlabeled
FROM r GROUP BY category
