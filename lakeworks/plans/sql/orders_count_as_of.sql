-- Rows of the merged orders table after the first extract day.
WITH days AS (
  SELECT dt, row_number() OVER (ORDER BY dt) AS version
  FROM (SELECT DISTINCT dt FROM order_extracts)
), daily AS (
  SELECT e.*, d.version
  FROM order_extracts e JOIN days d ON e.dt = d.dt
  WHERE e.order_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY d.version, e.order_id
    ORDER BY updated_at DESC, amount_cents DESC NULLS LAST, status DESC NULLS LAST,
             customer_id DESC NULLS LAST, placed_at DESC, note DESC NULLS LAST, items DESC NULLS LAST) = 1
)
SELECT 1 AS version, count(DISTINCT order_id) AS row_count
FROM daily WHERE version <= 1
