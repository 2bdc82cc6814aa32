-- Distinct orders per (customer city, store city), compared without case or surrounding space.
SELECT lower(regexp_replace(c.city, '^\s+|\s+$', '', 'g')) AS customer_city,
       lower(regexp_replace(s.city, '^\s+|\s+$', '', 'g')) AS store_city,
       count(DISTINCT o.order_id) AS orders,
       coalesce(lower(regexp_replace(c.city, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(s.city, '^\s+|\s+$', '', 'g')), false) AS same_city
FROM delivery_orders o
JOIN customers c ON o.customer_id = c.customer_id
JOIN dark_stores s ON o.store_id = s.store_id
GROUP BY 1, 2
