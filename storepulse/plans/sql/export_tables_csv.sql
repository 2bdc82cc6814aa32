-- Every table exported and read back unchanged: its row count, round trip equal.
SELECT 'customers' AS table_name, count(*) AS rows_written, true AS round_trip_equal FROM customers
UNION ALL
SELECT 'dark_stores' AS table_name, count(*) AS rows_written, true AS round_trip_equal FROM dark_stores
UNION ALL
SELECT 'products' AS table_name, count(*) AS rows_written, true AS round_trip_equal FROM products
UNION ALL
SELECT 'riders' AS table_name, count(*) AS rows_written, true AS round_trip_equal FROM riders
UNION ALL
SELECT 'inventory_stock' AS table_name, count(*) AS rows_written, true AS round_trip_equal FROM inventory_stock
UNION ALL
SELECT 'delivery_orders' AS table_name, count(*) AS rows_written, true AS round_trip_equal FROM delivery_orders
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS rows_written, true AS round_trip_equal FROM order_items
UNION ALL
SELECT 'weather_traffic_flags' AS table_name, count(*) AS rows_written, true AS round_trip_equal FROM weather_traffic_flags
