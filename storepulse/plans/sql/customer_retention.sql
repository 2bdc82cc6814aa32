WITH current AS (
  SELECT * FROM delivery_orders QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY actual_delivery_time DESC NULLS LAST, order_time DESC, promised_delivery_time DESC, store_id DESC NULLS LAST,
             customer_id DESC NULLS LAST, rider_id DESC NULLS LAST, order_value DESC NULLS LAST) = 1),
firsts AS (
  SELECT customer_id, order_id, order_time, coalesce(actual_delivery_time > promised_delivery_time, false) AS first_late
  FROM current WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_time, order_id) = 1),
spans AS (
  SELECT f.*, w::INTEGER AS weeks,
         EXISTS (SELECT 1 FROM current c WHERE c.customer_id = f.customer_id AND c.order_id <> f.order_id
                 AND c.order_time < f.order_time + to_days(7 * w::INTEGER)) AS returned
  FROM firsts f, generate_series(1, 12) g(w)
  WHERE f.order_time + to_days(7 * w::INTEGER) <= TIMESTAMP '2026-07-01'),
counts AS (SELECT first_late, weeks, count(*) AS customers, count(*) FILTER (WHERE returned) AS returned FROM spans GROUP BY ALL)
SELECT *, ((20000 * returned + customers) // (2 * customers) / 100.0)::DECIMAL(12, 2) AS returned_pct FROM counts
