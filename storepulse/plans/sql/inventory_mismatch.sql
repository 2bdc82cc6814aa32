-- Stocked, sold, surplus and surplus percentage per stocked pair of a known product.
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
