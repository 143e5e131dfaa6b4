-- One extract day's slice after the daily load.
SELECT *, amount_cents::DOUBLE / 100 AS amount_usd, amount_cents > 10000 AS is_high_value
FROM order_extracts
WHERE dt = '2026-02-15' AND order_id IS NOT NULL AND order_id <> ''
