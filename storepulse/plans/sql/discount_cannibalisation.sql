WITH lines AS (
  SELECT i.order_id, i.product_id, p.category, i.quantity, i.price_at_order < p.price AS discounted
  FROM (SELECT DISTINCT * FROM order_items) i JOIN products p USING (product_id)
  WHERE i.quantity > 0 AND i.price_at_order IS NOT NULL AND p.price IS NOT NULL AND p.category IS NOT NULL),
held AS (SELECT order_id, category, product_id, sum(quantity) AS units, bool_and(discounted) AS cheap, bool_or(discounted) AS partly
         FROM lines GROUP BY ALL),
compared AS (
  SELECT h.*, coalesce((SELECT sum(l.quantity) FROM lines l WHERE l.order_id = h.order_id AND l.category = h.category
                        AND l.product_id <> h.product_id AND NOT l.discounted), 0) AS others
  FROM held h WHERE cheap OR NOT partly)
SELECT product_id, count(*) FILTER (WHERE cheap) AS discount_orders, count(*) FILTER (WHERE NOT cheap) AS full_price_orders,
       avg(units) FILTER (WHERE cheap) AS own_units_discount, avg(units) FILTER (WHERE NOT cheap) AS own_units_full_price,
       avg(others) FILTER (WHERE cheap) AS other_units_discount, avg(others) FILTER (WHERE NOT cheap) AS other_units_full_price
FROM compared GROUP BY product_id HAVING count(*) FILTER (WHERE cheap) > 0 AND count(*) FILTER (WHERE NOT cheap) > 0
