-- Rows quarantined per table and first broken rule, after collapsing exact repeats;
-- rules in the order key, width, domain, reference; references against the parent's input rows.
SELECT 'customers' AS table_name, rule, count(*) AS rows_quarantined FROM (
    WITH d AS (SELECT DISTINCT * FROM customers),
    k AS (SELECT customer_id FROM d WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2)
    SELECT coalesce(CASE WHEN d.customer_id IS NULL OR d.customer_id IN (SELECT customer_id FROM k) THEN 'key' END,
                    CASE WHEN length(d.city) > 50 THEN 'width' END) AS rule
    FROM d
) WHERE rule IS NOT NULL GROUP BY rule
UNION ALL
SELECT 'dark_stores' AS table_name, rule, count(*) AS rows_quarantined FROM (
    WITH d AS (SELECT DISTINCT * FROM dark_stores),
    k AS (SELECT store_id FROM d WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) >= 2)
    SELECT coalesce(CASE WHEN d.store_id IS NULL OR d.store_id IN (SELECT store_id FROM k) THEN 'key' END,
                    CASE WHEN length(d.city) > 50 THEN 'width' END,
                    CASE WHEN length(d.zone) > 50 THEN 'width' END) AS rule
    FROM d
) WHERE rule IS NOT NULL GROUP BY rule
UNION ALL
SELECT 'products' AS table_name, rule, count(*) AS rows_quarantined FROM (
    WITH d AS (SELECT DISTINCT * FROM products),
    k AS (SELECT product_id FROM d WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2)
    SELECT coalesce(CASE WHEN d.product_id IS NULL OR d.product_id IN (SELECT product_id FROM k) THEN 'key' END,
                    CASE WHEN length(d.product_name) > 100 THEN 'width' END,
                    CASE WHEN length(d.category) > 50 THEN 'width' END,
                    CASE WHEN d.unit_cost IS NOT NULL AND (abs(d.unit_cost) >= 100000000 OR d.unit_cost <> round(d.unit_cost, 2)) THEN 'width' END,
                    CASE WHEN d.price IS NOT NULL AND (abs(d.price) >= 100000000 OR d.price <> round(d.price, 2)) THEN 'width' END) AS rule
    FROM d
) WHERE rule IS NOT NULL GROUP BY rule
UNION ALL
SELECT 'riders' AS table_name, rule, count(*) AS rows_quarantined FROM (
    WITH d AS (SELECT DISTINCT * FROM riders),
    k AS (SELECT rider_id FROM d WHERE rider_id IS NOT NULL GROUP BY rider_id HAVING count(*) >= 2)
    SELECT coalesce(CASE WHEN d.rider_id IS NULL OR d.rider_id IN (SELECT rider_id FROM k) THEN 'key' END,
                    CASE WHEN d.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dark_stores y WHERE y.store_id = d.store_id) THEN 'reference' END) AS rule
    FROM d
) WHERE rule IS NOT NULL GROUP BY rule
UNION ALL
SELECT 'inventory_stock' AS table_name, rule, count(*) AS rows_quarantined FROM (
    WITH d AS (SELECT DISTINCT * FROM inventory_stock),
    k AS (SELECT stock_id FROM d WHERE stock_id IS NOT NULL GROUP BY stock_id HAVING count(*) >= 2)
    SELECT coalesce(CASE WHEN d.stock_id IS NULL OR d.stock_id IN (SELECT stock_id FROM k) THEN 'key' END,
                    CASE WHEN length(d.batch_id) > 20 THEN 'width' END,
                    CASE WHEN d.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dark_stores y WHERE y.store_id = d.store_id) THEN 'reference' END,
                    CASE WHEN d.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = d.product_id) THEN 'reference' END) AS rule
    FROM d
) WHERE rule IS NOT NULL GROUP BY rule
UNION ALL
SELECT 'delivery_orders' AS table_name, rule, count(*) AS rows_quarantined FROM (
    WITH d AS (SELECT DISTINCT * FROM delivery_orders),
    k AS (SELECT order_id FROM d WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2)
    SELECT coalesce(CASE WHEN d.order_id IS NULL OR d.order_id IN (SELECT order_id FROM k) THEN 'key' END,
                    CASE WHEN d.order_value IS NOT NULL AND (abs(d.order_value) >= 100000000 OR d.order_value <> round(d.order_value, 2)) THEN 'width' END,
                    CASE WHEN d.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers y WHERE y.customer_id = d.customer_id) THEN 'reference' END,
                    CASE WHEN d.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dark_stores y WHERE y.store_id = d.store_id) THEN 'reference' END,
                    CASE WHEN d.rider_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM riders y WHERE y.rider_id = d.rider_id) THEN 'reference' END) AS rule
    FROM d
) WHERE rule IS NOT NULL GROUP BY rule
UNION ALL
SELECT 'order_items' AS table_name, rule, count(*) AS rows_quarantined FROM (
    WITH d AS (SELECT DISTINCT * FROM order_items),
    k AS (SELECT order_item_id FROM d WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) >= 2)
    SELECT coalesce(CASE WHEN d.order_item_id IS NULL OR d.order_item_id IN (SELECT order_item_id FROM k) THEN 'key' END,
                    CASE WHEN d.price_at_order IS NOT NULL AND (abs(d.price_at_order) >= 100000000 OR d.price_at_order <> round(d.price_at_order, 2)) THEN 'width' END,
                    CASE WHEN d.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM delivery_orders y WHERE y.order_id = d.order_id) THEN 'reference' END,
                    CASE WHEN d.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = d.product_id) THEN 'reference' END) AS rule
    FROM d
) WHERE rule IS NOT NULL GROUP BY rule
UNION ALL
SELECT 'weather_traffic_flags' AS table_name, rule, count(*) AS rows_quarantined FROM (
    WITH d AS (SELECT DISTINCT * FROM weather_traffic_flags),
    k AS (SELECT flag_id FROM d WHERE flag_id IS NOT NULL GROUP BY flag_id HAVING count(*) >= 2)
    SELECT coalesce(CASE WHEN d.flag_id IS NULL OR d.flag_id IN (SELECT flag_id FROM k) THEN 'key' END,
                    CASE WHEN length(d.zone) > 50 THEN 'width' END,
                    CASE WHEN length(d.traffic_level) > 10 THEN 'width' END,
                    CASE WHEN length(d.weather) > 20 THEN 'width' END,
                    CASE WHEN d.hour IS NOT NULL AND (d.hour < 0 OR d.hour > 23) THEN 'domain' END,
                    CASE WHEN d.traffic_level IS NOT NULL AND d.traffic_level NOT IN ('low', 'medium', 'high') THEN 'domain' END) AS rule
    FROM d
) WHERE rule IS NOT NULL GROUP BY rule
