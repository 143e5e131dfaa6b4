-- Orders with a non-empty id, with dollars and the high-value flag.
SELECT *, amount_cents::DOUBLE / 100 AS amount_usd, amount_cents > 10000 AS is_high_value
FROM order_extracts
WHERE order_id IS NOT NULL AND order_id <> ''
