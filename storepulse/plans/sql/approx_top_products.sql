-- Products on at least 1% of the lines with a product, with their line counts.
WITH c AS (SELECT product_id, count(*) AS est_lines FROM order_items WHERE product_id IS NOT NULL GROUP BY 1)
SELECT product_id, est_lines FROM c WHERE est_lines >= 0.01 * (SELECT sum(est_lines) FROM c)
