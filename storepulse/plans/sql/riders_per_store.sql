-- The riders of each store as a sorted list.
SELECT store_id, list_sort(list(rider_id)) AS rider_ids, count(*) AS riders_count
FROM riders WHERE store_id IS NOT NULL GROUP BY store_id
