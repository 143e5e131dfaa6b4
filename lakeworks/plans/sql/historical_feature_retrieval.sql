-- Point-in-time order (1 day) and customer (7 days) features per request.
WITH cur AS (
  SELECT * FROM order_extracts
  WHERE order_id IS NOT NULL AND order_id <> ''
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, amount_cents DESC NULLS LAST, status DESC NULLS LAST,
             dt DESC, customer_id DESC NULLS LAST, placed_at DESC, note DESC NULLS LAST, items DESC NULLS LAST) = 1
),
v AS (SELECT order_id, customer_id, placed_at AS ts, amount_cents::DOUBLE / 100 AS amount_usd,
             len(items)::BIGINT AS item_count FROM cur),
r AS (SELECT * FROM feature_requests),
o AS (
  SELECT r.request_id, v.amount_usd, v.item_count
  FROM r JOIN v ON v.order_id = r.order_id
   AND v.ts <= r.event_timestamp AND v.ts >= r.event_timestamp - INTERVAL 1 DAY
), c AS (
  SELECT r.request_id, v.order_id AS last_order_id, v.amount_usd AS last_amount_usd
  FROM r JOIN v ON v.customer_id = r.customer_id
   AND v.ts <= r.event_timestamp AND v.ts >= r.event_timestamp - INTERVAL 7 DAY
  QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY v.ts DESC, v.order_id DESC) = 1
)
SELECT r.request_id, r.customer_id, r.order_id, r.event_timestamp,
       o.amount_usd AS order_amount_usd, o.item_count AS order_item_count,
       c.last_order_id AS customer_last_order_id, c.last_amount_usd AS customer_last_amount_usd
FROM r LEFT JOIN o ON o.request_id = r.request_id LEFT JOIN c ON c.request_id = r.request_id
