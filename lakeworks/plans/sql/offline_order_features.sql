-- Offline training rows of current orders.
WITH cur AS (
  SELECT * FROM order_extracts
  WHERE order_id IS NOT NULL AND order_id <> ''
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, amount_cents DESC NULLS LAST, status DESC NULLS LAST,
             dt DESC, customer_id DESC NULLS LAST, placed_at DESC, note DESC NULLS LAST, items DESC NULLS LAST) = 1
)
SELECT order_id, customer_id, placed_at AS event_timestamp, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS created,
       amount_cents::DOUBLE / 100 AS amount_usd
FROM cur
