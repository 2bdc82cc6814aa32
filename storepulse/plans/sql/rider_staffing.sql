-- The number under way can only peak when a delivery starts or an hour begins, so it is counted at these moments.
WITH current AS (
  SELECT order_id, max({a: coalesce(actual_delivery_time, '0001-01-01'::TIMESTAMP), t: order_time, p: promised_delivery_time, s: coalesce(store_id, -1)}) AS w
  FROM delivery_orders GROUP BY order_id),
trips AS (SELECT w.s AS store_id, w.t AS starts, w.a AS ends FROM current WHERE w.s <> -1 AND w.a > w.t),
hours AS (
  SELECT store_id, starts, ends, unnest(generate_series(date_trunc('hour', starts), date_trunc('hour', ends - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour_start
  FROM trips),
moments AS (SELECT DISTINCT store_id, hour_start, greatest(starts, hour_start) AS at FROM hours),
counts AS (
  SELECT m.store_id, m.hour_start, m.at, count(*) AS n
  FROM moments m JOIN hours h ON h.store_id = m.store_id AND h.hour_start = m.hour_start AND h.starts <= m.at AND h.ends > m.at
  GROUP BY ALL),
peaks AS (SELECT store_id, hour_start, max(n) AS peak_orders FROM counts GROUP BY ALL),
staffed AS (
  SELECT p.store_id, p.hour_start, p.peak_orders, count(r.store_id) AS riders
  FROM peaks p LEFT JOIN riders r ON r.store_id = p.store_id AND (r.join_date IS NULL OR r.join_date <= p.hour_start::DATE)
  GROUP BY ALL)
SELECT store_id, hour_start, peak_orders, riders, greatest(peak_orders - riders, 0) AS riders_short FROM staffed
