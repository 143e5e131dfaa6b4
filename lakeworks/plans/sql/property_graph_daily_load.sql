-- Nodes of the order graph after all extract days, with the last day's values.
WITH r AS (SELECT * FROM order_extracts WHERE order_id <> ''),
o AS (
  SELECT order_id, status, amount_cents,
         row_number() OVER (PARTITION BY order_id ORDER BY dt DESC, updated_at DESC, amount_cents DESC NULLS LAST, status DESC NULLS LAST) AS place
  FROM r
),
named AS (
  SELECT 'Order' AS node_type, order_id AS node_id, dt FROM r
  UNION ALL SELECT 'Customer', customer_id, dt FROM r WHERE customer_id IS NOT NULL
  UNION ALL SELECT 'Product', code, dt FROM (SELECT unnest(items) AS code, dt FROM r) WHERE code IS NOT NULL
)
SELECT n.node_type, n.node_id, o.status, o.amount_cents, min(n.dt) AS first_dt, max(n.dt) AS last_dt
FROM named n LEFT JOIN o ON n.node_type = 'Order' AND o.order_id = n.node_id AND o.place = 1
GROUP BY ALL
