-- Late-delivery rate by the rider's tenure in whole months on the order date.
WITH j AS (
    SELECT o.*, r.join_date,
           (year(CAST(o.order_time AS DATE)) - year(r.join_date)) * 12
           + (month(CAST(o.order_time AS DATE)) - month(r.join_date))
           - CASE WHEN day(CAST(o.order_time AS DATE)) < day(r.join_date)
                   AND NOT (day(CAST(o.order_time AS DATE)) = day(last_day(CAST(o.order_time AS DATE)))
                            AND day(r.join_date) = day(last_day(r.join_date)))
                  THEN 1 ELSE 0 END AS tenure_months
    FROM delivery_orders o JOIN riders r ON o.rider_id = r.rider_id
    WHERE r.join_date IS NOT NULL
), g AS (
    SELECT CAST(tenure_months AS BIGINT) AS tenure_months, count(*) AS total_orders,
           count(*) FILTER (WHERE actual_delivery_time > promised_delivery_time) AS breached_orders
    FROM j GROUP BY 1
)
SELECT tenure_months, total_orders, breached_orders,
       CAST(((20000 * breached_orders + total_orders) // (2 * total_orders)) * 0.01 AS DECIMAL(12,2)) AS breach_rate_pct
FROM g ORDER BY tenure_months ASC NULLS LAST
