-- Text over its declared width and amounts that do not fit numeric(10,2).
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
