-- Per store and Monday-start week: the busiest day's orders against the store's capacity.
WITH daily AS (
    SELECT store_id, CAST(order_time AS DATE) AS order_date, count(*) AS day_orders
    FROM delivery_orders
    WHERE store_id IS NOT NULL AND order_time IS NOT NULL
    GROUP BY 1, 2
), caps AS (
    SELECT store_id, max(capacity) AS capacity
    FROM dark_stores WHERE store_id IS NOT NULL GROUP BY 1
), w AS (
    SELECT d.store_id, CAST(date_trunc('week', d.order_date) AS DATE) AS week_start,
           max(c.capacity) AS capacity, count(*) AS active_days,
           CAST(sum(d.day_orders) AS BIGINT) AS total_orders, max(d.day_orders) AS peak_day_orders,
           CAST(sum(CASE WHEN c.capacity IS NULL THEN NULL WHEN d.day_orders > c.capacity THEN 1 ELSE 0 END)
                AS BIGINT) AS days_over_capacity
    FROM daily d LEFT JOIN caps c ON d.store_id = c.store_id
    GROUP BY 1, 2
)
SELECT store_id, week_start, capacity, active_days, total_orders, peak_day_orders, days_over_capacity,
       CASE WHEN capacity = 0 THEN NULL
            ELSE CAST(((20000 * peak_day_orders + capacity) // (2 * capacity)) * 0.01 AS DECIMAL(12,2))
       END AS peak_utilisation_pct
FROM w ORDER BY store_id, week_start
