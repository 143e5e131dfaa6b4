-- Raw orders with an id, plus dollars and the processing time of the run.
SELECT *, amount_cents::DOUBLE / 100 AS amount_usd,
       TIMESTAMPTZ '2026-04-01 00:00:00+00' AS processed_at
FROM order_extracts
WHERE order_id IS NOT NULL
