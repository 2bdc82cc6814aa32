-- Units restocked per store and product over all history.
SELECT store_id, product_id, CAST(sum(quantity) AS BIGINT) AS total_stocked
FROM inventory_stock GROUP BY store_id, product_id
