-- Units sold per store and product: lines joined to every row of their order.
SELECT o.store_id, i.product_id, CAST(sum(i.quantity) AS BIGINT) AS total_sold
FROM order_items i JOIN delivery_orders o ON i.order_id = o.order_id
GROUP BY 1, 2
