-- Customers and their distinct orders per city and order-frequency tier.
WITH n AS (
    SELECT customer_id, count(DISTINCT order_id) AS n FROM delivery_orders
    WHERE customer_id IS NOT NULL GROUP BY customer_id
), c AS (
    SELECT c.city, coalesce(n.n, 0) AS n FROM customers c LEFT JOIN n ON c.customer_id = n.customer_id
)
SELECT city,
       CASE WHEN n = 0 THEN '0' WHEN n <= 3 THEN '1-3' WHEN n <= 8 THEN '4-8' ELSE '9+' END AS tier,
       count(*) AS customers, CAST(sum(n) AS BIGINT) AS orders
FROM c GROUP BY 1, 2
