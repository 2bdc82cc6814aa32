-- Three weighted draws per distinct order from the catalogue, seed 42.
WITH w AS (
    SELECT product_id,
           CASE category WHEN 'Dairy' THEN 30 WHEN 'Fresh Produce' THEN 30 WHEN 'Bakery' THEN 15
                         WHEN 'Snacks' THEN 25 WHEN 'Beverages' THEN 20 WHEN 'Personal Care' THEN 8
                         WHEN 'Household' THEN 8 WHEN 'Frozen Foods' THEN 12 WHEN 'Staples' THEN 16
                         WHEN 'Baby Care' THEN 5 ELSE 0 END AS w
    FROM products
), c AS (
    SELECT product_id, w, coalesce(sum(w) OVER (ORDER BY product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lo
    FROM w
), t AS (SELECT sum(w) AS total FROM w),
d AS (
    SELECT o.order_id, CAST(k AS INTEGER) AS draw,
           CAST(('0x' || substr(md5('42:' || CAST(o.order_id AS VARCHAR) || ':' || CAST(k AS VARCHAR)), 1, 8)) AS UBIGINT) % (SELECT total FROM t) AS h
    FROM (SELECT DISTINCT order_id FROM delivery_orders) o, unnest(range(1, 4)) AS r(k)
)
SELECT d.order_id, d.draw, c.product_id
FROM d JOIN c ON d.h >= c.lo AND d.h < c.lo + c.w
