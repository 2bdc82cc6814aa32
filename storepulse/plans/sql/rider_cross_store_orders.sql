-- Order rows delivered by a rider of another store, per pair of stores.
SELECT o.store_id AS order_store_id, r.store_id AS rider_store_id,
       count(*) AS order_rows, count(DISTINCT o.rider_id) AS riders
FROM delivery_orders o JOIN riders r ON o.rider_id = r.rider_id
WHERE o.store_id IS NOT NULL AND r.store_id IS NOT NULL AND o.store_id <> r.store_id
GROUP BY 1, 2
