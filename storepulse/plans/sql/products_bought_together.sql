WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL),
alone AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY ALL),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_together
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, baskets_together, a.n AS baskets_a, b.n AS baskets_b,
       baskets_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN alone a ON a.product_id = product_a JOIN alone b ON b.product_id = product_b
