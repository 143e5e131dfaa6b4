-- Order ids inserted or changed between the first and the newest version.
WITH days AS (
  SELECT dt, row_number() OVER (ORDER BY dt) AS version
  FROM (SELECT DISTINCT dt FROM order_extracts)
), daily AS (
  SELECT e.*, d.version
  FROM order_extracts e JOIN days d ON e.dt = d.dt
  WHERE e.order_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY d.version, e.order_id
    ORDER BY updated_at DESC, amount_cents DESC NULLS LAST, status DESC NULLS LAST,
             customer_id DESC NULLS LAST, placed_at DESC, note DESC NULLS LAST, items DESC NULLS LAST) = 1
),
a AS (SELECT * FROM daily WHERE version <= 1
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1),
b AS (SELECT * FROM daily
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version DESC) = 1)
SELECT b.order_id,
       CASE WHEN a.order_id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       a.status AS from_status, b.status AS to_status,
       a.amount_cents AS from_amount_cents, b.amount_cents AS to_amount_cents
FROM b LEFT JOIN a ON a.order_id = b.order_id
WHERE a.order_id IS NULL OR NOT (
      a.customer_id IS NOT DISTINCT FROM b.customer_id AND a.status IS NOT DISTINCT FROM b.status
  AND a.amount_cents IS NOT DISTINCT FROM b.amount_cents AND a.placed_at IS NOT DISTINCT FROM b.placed_at
  AND a.updated_at IS NOT DISTINCT FROM b.updated_at AND a.items IS NOT DISTINCT FROM b.items
  AND a.note IS NOT DISTINCT FROM b.note AND a.dt IS NOT DISTINCT FROM b.dt)
