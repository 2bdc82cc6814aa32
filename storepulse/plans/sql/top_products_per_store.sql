-- The five best-selling products of each store by units.
WITH d AS (
    SELECT o.store_id, i.product_id, CAST(sum(i.quantity) AS BIGINT) AS total_sold
    FROM order_items i JOIN delivery_orders o ON i.order_id = o.order_id GROUP BY 1, 2
), r AS (
    SELECT store_id, product_id, total_sold,
           row_number() OVER (PARTITION BY store_id ORDER BY total_sold DESC, product_id ASC) AS rank
    FROM d WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND total_sold IS NOT NULL
)
SELECT store_id, CAST(rank AS INTEGER) AS rank, product_id, total_sold FROM r WHERE rank <= 5
