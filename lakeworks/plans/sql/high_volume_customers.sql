-- Customers with more than ten orders.
WITH cur AS (
  SELECT * FROM order_extracts
  WHERE order_id IS NOT NULL AND order_id <> ''
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, amount_cents DESC NULLS LAST, status DESC NULLS LAST,
             dt DESC, customer_id DESC NULLS LAST, placed_at DESC, note DESC NULLS LAST, items DESC NULLS LAST) = 1
)
SELECT customer_id, count(*) AS order_count
FROM cur WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) > 10
