-- Order rows whose charged value differs from the value of their lines.
WITH v AS (
    SELECT order_id, CAST(coalesce(sum(quantity * price_at_order), 0) AS DECIMAL(18,2)) AS lines_value
    FROM order_items GROUP BY order_id
), ov AS (
    SELECT o.order_id, o.order_value, v.lines_value
    FROM delivery_orders o LEFT JOIN v ON o.order_id = v.order_id
)
SELECT order_id, order_value, lines_value, CAST(order_value - lines_value AS DECIMAL(18,2)) AS difference
FROM ov
WHERE order_value IS DISTINCT FROM lines_value
