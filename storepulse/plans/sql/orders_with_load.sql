-- Each order row with a store, plus its store-hour order count and load bucket.
WITH o AS (SELECT * FROM delivery_orders WHERE store_id IS NOT NULL),
l AS (
    SELECT store_id, CAST(order_time AS DATE) AS d, hour(order_time) AS h, count(*) AS n
    FROM o GROUP BY 1, 2, 3
)
SELECT o.order_id, o.customer_id, o.store_id, o.rider_id, o.order_time, o.promised_delivery_time,
       o.actual_delivery_time, o.order_value, l.n AS concurrent_orders,
       CASE WHEN l.n <= 5 THEN 'Low (1-5)' WHEN l.n <= 12 THEN 'Medium (6-12)' ELSE 'High (13+)' END AS load_bucket
FROM o JOIN l ON o.store_id = l.store_id AND CAST(o.order_time AS DATE) = l.d AND hour(o.order_time) = l.h
