-- The delivery zones that have a store.
SELECT DISTINCT zone FROM dark_stores
