-- The 20 largest current orders above 5000 cents.
WITH cur AS (
  SELECT * FROM order_extracts
  WHERE order_id IS NOT NULL AND order_id <> ''
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, amount_cents DESC NULLS LAST, status DESC NULLS LAST,
             dt DESC, customer_id DESC NULLS LAST, placed_at DESC, note DESC NULLS LAST, items DESC NULLS LAST) = 1
)
SELECT order_id, status, amount_cents FROM cur
WHERE amount_cents > 5000
ORDER BY amount_cents DESC, order_id
LIMIT 20
