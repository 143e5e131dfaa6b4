-- Stream-upserted orders: per order id the parsed event with the greatest offset.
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
)
SELECT order_id, customer_id, amount_cents, status, epoch_ms(placed_ms) AT TIME ZONE 'UTC' AS placed_at
FROM e WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "offset" DESC) = 1
