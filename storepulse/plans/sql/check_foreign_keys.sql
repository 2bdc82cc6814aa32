-- Non-NULL references without a parent, per declared foreign key.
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
