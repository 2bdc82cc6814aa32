-- Per pair with a negative running balance: active days, negative days, first negative day.
WITH e AS (
    SELECT store_id, product_id, stock_in_date AS day, quantity AS stocked, NULL::INTEGER AS sold
    FROM inventory_stock WHERE store_id IS NOT NULL AND product_id IS NOT NULL
    UNION ALL
    SELECT o.store_id, i.product_id, CAST(o.order_time AS DATE), NULL::INTEGER, i.quantity
    FROM order_items i JOIN delivery_orders o ON i.order_id = o.order_id
    WHERE o.store_id IS NOT NULL AND i.product_id IS NOT NULL
), g AS (
    SELECT store_id, product_id, day,
           coalesce(sum(stocked), 0) AS stocked, coalesce(sum(sold), 0) AS sold
    FROM e GROUP BY 1, 2, 3
), b AS (
    SELECT store_id, product_id, day,
           sum(stocked - sold) OVER (PARTITION BY store_id, product_id ORDER BY day) AS balance
    FROM g
)
SELECT store_id, product_id, count(*) AS active_days,
       count(*) FILTER (WHERE balance < 0) AS negative_days,
       min(day) FILTER (WHERE balance < 0) AS first_negative_day
FROM b GROUP BY 1, 2
HAVING count(*) FILTER (WHERE balance < 0) > 0
