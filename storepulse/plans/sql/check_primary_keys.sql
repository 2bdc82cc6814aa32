-- Primary-key violations per table: NULL keys plus repeats of non-NULL keys.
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
