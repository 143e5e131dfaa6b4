-- Serving values per request, null when absent or older than seven days.
WITH cur AS (
  SELECT * FROM order_extracts
  WHERE order_id IS NOT NULL AND order_id <> ''
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, amount_cents DESC NULLS LAST, status DESC NULLS LAST,
             dt DESC, customer_id DESC NULLS LAST, placed_at DESC, note DESC NULLS LAST, items DESC NULLS LAST) = 1
),
serving AS (
  SELECT customer_id, placed_at AS event_timestamp, order_id, amount_cents::DOUBLE / 100 AS amount_usd
  FROM cur
  WHERE customer_id IS NOT NULL AND placed_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND placed_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY placed_at DESC, order_id DESC) = 1
)
SELECT r.request_id, r.customer_id,
       CASE WHEN s.event_timestamp >= TIMESTAMPTZ '2026-03-25 00:00:00+00' THEN s.amount_usd END AS amount_usd,
       CASE WHEN s.event_timestamp >= TIMESTAMPTZ '2026-03-25 00:00:00+00' THEN s.order_id END AS order_id
FROM feature_requests r LEFT JOIN serving s ON s.customer_id = r.customer_id
