-- Each order row with the value of its lines.
WITH v AS (
    SELECT order_id, CAST(coalesce(sum(quantity * price_at_order), 0) AS DECIMAL(18,2)) AS lines_value
    FROM order_items GROUP BY order_id
)
SELECT o.order_id, o.order_value, v.lines_value
FROM delivery_orders o LEFT JOIN v ON o.order_id = v.order_id
