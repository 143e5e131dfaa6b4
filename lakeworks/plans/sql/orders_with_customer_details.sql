-- Current orders with their operational customer rows.
WITH cur AS (
  SELECT * FROM order_extracts
  WHERE order_id IS NOT NULL AND order_id <> ''
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, amount_cents DESC NULLS LAST, status DESC NULLS LAST,
             dt DESC, customer_id DESC NULLS LAST, placed_at DESC, note DESC NULLS LAST, items DESC NULLS LAST) = 1
)
SELECT cur.order_id, cur.customer_id, cur.status, cur.amount_cents::DOUBLE / 100 AS amount_usd,
       c.name, c.email, c.nation_key
FROM cur JOIN crm_customers c ON c.customer_id = cur.customer_id
