-- Merged orders table after loading every extract day in order: per order id,
-- the newest row of the latest day that holds it.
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
SELECT order_id, customer_id, status, amount_cents, placed_at, updated_at, items, note, dt,
       amount_cents::DOUBLE / 100 AS amount_usd,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS processed_at
FROM daily
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1
