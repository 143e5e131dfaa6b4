-- Orders whose latest event disagrees with the latest extract in status or amount.
WITH r AS (SELECT DISTINCT ON ("offset") * FROM order_events),
p AS (SELECT "offset", "partition", "timestamp", CASE WHEN json_valid(value) THEN value END AS j FROM r),
e AS (
  SELECT "offset", "partition", "timestamp", j->>'$.order_id' AS order_id,
         j->>'$.customer_id' AS customer_id, j->>'$.status' AS status,
         CASE WHEN regexp_full_match(j->>'$.amount_cents', '-?[0-9]+')
              THEN TRY_CAST(j->>'$.amount_cents' AS BIGINT) END AS amount_cents,
         CASE WHEN regexp_full_match(j->>'$.placed_at', '-?[0-9]+')
              THEN TRY_CAST(j->>'$.placed_at' AS BIGINT) END AS placed_ms
  FROM p
),
s AS (SELECT * FROM e WHERE order_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "offset" DESC) = 1),
cur AS (
  SELECT * FROM order_extracts
  WHERE order_id IS NOT NULL AND order_id <> ''
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, amount_cents DESC NULLS LAST, status DESC NULLS LAST,
             dt DESC, customer_id DESC NULLS LAST, placed_at DESC, note DESC NULLS LAST, items DESC NULLS LAST) = 1
)
SELECT s.order_id, s.status AS stream_status, cur.status AS batch_status,
       s.amount_cents AS stream_amount_cents, cur.amount_cents AS batch_amount_cents
FROM s JOIN cur ON cur.order_id = s.order_id
WHERE s.status IS DISTINCT FROM cur.status OR s.amount_cents IS DISTINCT FROM cur.amount_cents
