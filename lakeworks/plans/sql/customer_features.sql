-- Customer features over the 30 days before 2026-04-01.
WITH cur AS (
  SELECT * FROM order_extracts
  WHERE order_id IS NOT NULL AND order_id <> ''
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, amount_cents DESC NULLS LAST, status DESC NULLS LAST,
             dt DESC, customer_id DESC NULLS LAST, placed_at DESC, note DESC NULLS LAST, items DESC NULLS LAST) = 1
)
SELECT customer_id, count(*) AS order_count_30d, sum(amount_cents)::DOUBLE / 100 AS total_spend_usd_30d,
       avg(amount_cents) / 100 AS avg_order_value_usd,
       first(status ORDER BY placed_at, order_id) AS preferred_status,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS event_timestamp, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS created
FROM cur
WHERE customer_id IS NOT NULL
  AND placed_at >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND placed_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY customer_id
