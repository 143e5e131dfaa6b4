-- Valid-order summary with rows kept and dropped; averages rounded half up.
WITH v AS (
  SELECT order_id IS NOT NULL AND order_id <> '' AND coalesce(amount_cents > 0, false) AS ok,
         amount_cents
  FROM order_extracts
), a AS (
  SELECT count(*) FILTER (WHERE ok) AS n,
         coalesce(sum(amount_cents) FILTER (WHERE ok), 0) AS s,
         count(*) AS rows_in
  FROM v
)
SELECT n AS order_count, s::DOUBLE / 100 AS total_revenue_usd,
       ((2 * s + greatest(n, 1)) // (2 * greatest(n, 1)))::DOUBLE / 100 AS avg_order_value,
       rows_in, rows_in - n AS rows_dropped
FROM a
