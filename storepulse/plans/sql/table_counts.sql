-- Row count of each operational table.
SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
UNION ALL
SELECT 'dark_stores' AS table_name, count(*) AS row_count FROM dark_stores
UNION ALL
SELECT 'products' AS table_name, count(*) AS row_count FROM products
UNION ALL
SELECT 'riders' AS table_name, count(*) AS row_count FROM riders
UNION ALL
SELECT 'inventory_stock' AS table_name, count(*) AS row_count FROM inventory_stock
UNION ALL
SELECT 'delivery_orders' AS table_name, count(*) AS row_count FROM delivery_orders
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS row_count FROM order_items
UNION ALL
SELECT 'weather_traffic_flags' AS table_name, count(*) AS row_count FROM weather_traffic_flags
