-- Every key, reference, domain and width rule with its violations.
SELECT 'primary_key' AS "check", * FROM (
SELECT 'customers' AS table_name, 'primary_key' AS rule, count(*) - count(DISTINCT customer_id) AS violations FROM customers
UNION ALL
SELECT 'dark_stores' AS table_name, 'primary_key' AS rule, count(*) - count(DISTINCT store_id) AS violations FROM dark_stores
UNION ALL
SELECT 'products' AS table_name, 'primary_key' AS rule, count(*) - count(DISTINCT product_id) AS violations FROM products
UNION ALL
SELECT 'riders' AS table_name, 'primary_key' AS rule, count(*) - count(DISTINCT rider_id) AS violations FROM riders
UNION ALL
SELECT 'inventory_stock' AS table_name, 'primary_key' AS rule, count(*) - count(DISTINCT stock_id) AS violations FROM inventory_stock
UNION ALL
SELECT 'delivery_orders' AS table_name, 'primary_key' AS rule, count(*) - count(DISTINCT order_id) AS violations FROM delivery_orders
UNION ALL
SELECT 'order_items' AS table_name, 'primary_key' AS rule, count(*) - count(DISTINCT order_item_id) AS violations FROM order_items
UNION ALL
SELECT 'weather_traffic_flags' AS table_name, 'primary_key' AS rule, count(*) - count(DISTINCT flag_id) AS violations FROM weather_traffic_flags
)
UNION ALL
SELECT 'foreign_key', * FROM (
SELECT 'riders' AS table_name, 'store_id -> dark_stores.store_id' AS rule, count(*) AS violations
FROM riders x WHERE x.store_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dark_stores y WHERE y.store_id = x.store_id)
UNION ALL
SELECT 'inventory_stock' AS table_name, 'store_id -> dark_stores.store_id' AS rule, count(*) AS violations
FROM inventory_stock x WHERE x.store_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dark_stores y WHERE y.store_id = x.store_id)
UNION ALL
SELECT 'inventory_stock' AS table_name, 'product_id -> products.product_id' AS rule, count(*) AS violations
FROM inventory_stock x WHERE x.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = x.product_id)
UNION ALL
SELECT 'delivery_orders' AS table_name, 'customer_id -> customers.customer_id' AS rule, count(*) AS violations
FROM delivery_orders x WHERE x.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customers y WHERE y.customer_id = x.customer_id)
UNION ALL
SELECT 'delivery_orders' AS table_name, 'store_id -> dark_stores.store_id' AS rule, count(*) AS violations
FROM delivery_orders x WHERE x.store_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dark_stores y WHERE y.store_id = x.store_id)
UNION ALL
SELECT 'delivery_orders' AS table_name, 'rider_id -> riders.rider_id' AS rule, count(*) AS violations
FROM delivery_orders x WHERE x.rider_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM riders y WHERE y.rider_id = x.rider_id)
UNION ALL
SELECT 'order_items' AS table_name, 'order_id -> delivery_orders.order_id' AS rule, count(*) AS violations
FROM order_items x WHERE x.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM delivery_orders y WHERE y.order_id = x.order_id)
UNION ALL
SELECT 'order_items' AS table_name, 'product_id -> products.product_id' AS rule, count(*) AS violations
FROM order_items x WHERE x.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products y WHERE y.product_id = x.product_id)
)
UNION ALL
SELECT 'domain', * FROM (
SELECT 'weather_traffic_flags' AS table_name, 'hour between 0 and 23' AS rule,
       count(*) FILTER (WHERE hour IS NOT NULL AND (hour < 0 OR hour > 23)) AS violations
FROM weather_traffic_flags
UNION ALL
SELECT 'weather_traffic_flags', 'traffic_level in (low, medium, high)',
       count(*) FILTER (WHERE traffic_level IS NOT NULL AND traffic_level NOT IN ('low', 'medium', 'high'))
FROM weather_traffic_flags
)
UNION ALL
SELECT 'width', * FROM (
SELECT 'customers' AS table_name, 'city length <= 50' AS rule, count(*) FILTER (WHERE length(city) > 50) AS violations FROM customers
UNION ALL
SELECT 'dark_stores' AS table_name, 'city length <= 50' AS rule, count(*) FILTER (WHERE length(city) > 50) AS violations FROM dark_stores
UNION ALL
SELECT 'dark_stores' AS table_name, 'zone length <= 50' AS rule, count(*) FILTER (WHERE length(zone) > 50) AS violations FROM dark_stores
UNION ALL
SELECT 'products' AS table_name, 'product_name length <= 100' AS rule, count(*) FILTER (WHERE length(product_name) > 100) AS violations FROM products
UNION ALL
SELECT 'products' AS table_name, 'category length <= 50' AS rule, count(*) FILTER (WHERE length(category) > 50) AS violations FROM products
UNION ALL
SELECT 'inventory_stock' AS table_name, 'batch_id length <= 20' AS rule, count(*) FILTER (WHERE length(batch_id) > 20) AS violations FROM inventory_stock
UNION ALL
SELECT 'weather_traffic_flags' AS table_name, 'zone length <= 50' AS rule, count(*) FILTER (WHERE length(zone) > 50) AS violations FROM weather_traffic_flags
UNION ALL
SELECT 'weather_traffic_flags' AS table_name, 'traffic_level length <= 10' AS rule, count(*) FILTER (WHERE length(traffic_level) > 10) AS violations FROM weather_traffic_flags
UNION ALL
SELECT 'weather_traffic_flags' AS table_name, 'weather length <= 20' AS rule, count(*) FILTER (WHERE length(weather) > 20) AS violations FROM weather_traffic_flags
UNION ALL
SELECT 'products', 'unit_cost fits numeric(10,2)', count(*) FILTER (WHERE unit_cost IS NOT NULL AND (abs(unit_cost) >= 100000000 OR unit_cost <> round(unit_cost, 2))) FROM products
UNION ALL
SELECT 'products', 'price fits numeric(10,2)', count(*) FILTER (WHERE price IS NOT NULL AND (abs(price) >= 100000000 OR price <> round(price, 2))) FROM products
UNION ALL
SELECT 'delivery_orders', 'order_value fits numeric(10,2)', count(*) FILTER (WHERE order_value IS NOT NULL AND (abs(order_value) >= 100000000 OR order_value <> round(order_value, 2))) FROM delivery_orders
UNION ALL
SELECT 'order_items', 'price_at_order fits numeric(10,2)', count(*) FILTER (WHERE price_at_order IS NOT NULL AND (abs(price_at_order) >= 100000000 OR price_at_order <> round(price_at_order, 2))) FROM order_items
)
