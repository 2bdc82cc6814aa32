-- The stores of each city as a sorted list.
SELECT city, list_sort(list(store_id)) AS store_ids
FROM dark_stores WHERE city IS NOT NULL GROUP BY city
