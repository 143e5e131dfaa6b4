-- Orders processed in the seven days before 2026-04-01, with the processing day.
SELECT order_id, customer_id, status, amount_cents::DOUBLE / 100 AS amount_usd,
       date_trunc('day', updated_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS order_date
FROM order_extracts
WHERE order_id IS NOT NULL AND updated_at >= TIMESTAMPTZ '2026-03-25 00:00:00+00'
