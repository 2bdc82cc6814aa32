-- Givers and takers as intervals of running totals; a pair exchanges the overlap of its intervals.
WITH supply AS (SELECT store_id, product_id, sum(quantity) AS n FROM inventory_stock GROUP BY ALL),
demand AS (SELECT o.store_id, i.product_id, sum(i.quantity) AS n
           FROM order_items i JOIN delivery_orders o USING (order_id) GROUP BY ALL),
cities AS (SELECT store_id, min(city) AS city FROM dark_stores GROUP BY ALL),
pairs AS (SELECT store_id, product_id FROM supply UNION SELECT store_id, product_id FROM demand),
balances AS (
  SELECT p.store_id, c.city, p.product_id, coalesce(s.n, 0) - coalesce(d.n, 0) AS balance
  FROM pairs p JOIN cities c USING (store_id)
  LEFT JOIN supply s USING (store_id, product_id) LEFT JOIN demand d USING (store_id, product_id)
  WHERE p.product_id IS NOT NULL),
lines AS (
  SELECT *, sum(abs(balance)) OVER (PARTITION BY product_id, city, balance > 0
                                    ORDER BY abs(balance) DESC, store_id ROWS UNBOUNDED PRECEDING) AS upto
  FROM balances WHERE balance <> 0),
moved AS (
  SELECT t.product_id, g.store_id AS from_store_id, t.store_id AS to_store_id,
         least(g.upto, t.upto) - greatest(g.upto - g.balance, t.upto + t.balance) AS units
  FROM lines t JOIN lines g ON t.product_id = g.product_id AND t.city = g.city AND t.balance < 0 AND g.balance > 0
   AND g.upto > t.upto + t.balance AND t.upto > g.upto - g.balance),
bought AS (
  SELECT t.product_id, NULL::BIGINT AS from_store_id, t.store_id AS to_store_id, -t.balance - coalesce(sum(m.units), 0) AS units
  FROM lines t LEFT JOIN moved m ON m.product_id = t.product_id AND m.to_store_id = t.store_id
  WHERE t.balance < 0 GROUP BY t.product_id, t.store_id, t.balance)
SELECT product_id, from_store_id, to_store_id, units::BIGINT AS units FROM moved
UNION ALL SELECT product_id, from_store_id, to_store_id, units::BIGINT FROM bought WHERE units > 0
