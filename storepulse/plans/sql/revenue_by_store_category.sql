-- Units and line revenue per store and product category.
SELECT o.store_id, p.category,
       CAST(coalesce(sum(i.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(i.quantity * i.price_at_order), 0) AS DECIMAL(18,2)) AS revenue
FROM order_items i
JOIN delivery_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
GROUP BY 1, 2
