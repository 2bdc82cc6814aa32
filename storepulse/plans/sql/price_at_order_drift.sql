-- Per known product: lines priced, lines paid off the list price, least and greatest price paid.
SELECT i.product_id, count(i.price_at_order) AS priced_lines,
       count(*) FILTER (WHERE i.price_at_order <> p.price) AS drifted_lines,
       min(i.price_at_order) AS min_paid, max(i.price_at_order) AS max_paid, p.price AS list_price
FROM order_items i JOIN products p ON i.product_id = p.product_id
GROUP BY i.product_id, p.price
