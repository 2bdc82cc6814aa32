-- How many distinct orders have 0, 1, 2, ... distinct lines.
WITH l AS (SELECT order_id, count(DISTINCT order_item_id) AS n FROM order_items GROUP BY order_id),
o AS (SELECT DISTINCT order_id FROM delivery_orders)
SELECT CAST(coalesce(l.n, 0) AS BIGINT) AS lines, count(*) AS orders
FROM o LEFT JOIN l ON o.order_id = l.order_id GROUP BY 1
