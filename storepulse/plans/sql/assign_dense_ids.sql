-- Dense restock ids in the order (store, product, date, stock id), NULLs first.
SELECT stock_id, new_id, 'B' || CAST(new_id AS VARCHAR) AS new_batch_id
FROM (
    SELECT stock_id,
           row_number() OVER (ORDER BY store_id ASC NULLS FIRST, product_id ASC NULLS FIRST,
                                       stock_in_date ASC NULLS FIRST, stock_id ASC NULLS FIRST) AS new_id
    FROM inventory_stock
)
