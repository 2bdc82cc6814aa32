-- Per pair restocked on two or more dates: rows, dates, mean gap and perishability.
WITH c AS (
    SELECT store_id, product_id, count(*) AS restock_rows, count(DISTINCT stock_in_date) AS restock_dates,
           min(stock_in_date) AS f, max(stock_in_date) AS l
    FROM inventory_stock GROUP BY 1, 2 HAVING count(DISTINCT stock_in_date) >= 2
)
SELECT c.store_id, c.product_id, c.restock_rows, c.restock_dates,
       CAST(date_diff('day', c.f, c.l) AS DOUBLE) / (c.restock_dates - 1) AS mean_gap_days,
       p.shelf_life_days <= 10 AS perishable
FROM c LEFT JOIN products p ON c.product_id = p.product_id
