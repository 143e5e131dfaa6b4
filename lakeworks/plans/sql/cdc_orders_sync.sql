-- Orders table after the whole change topic: last upsert, soft deletes.
WITH r AS (SELECT DISTINCT ON ("offset") * FROM order_changes WHERE value IS NOT NULL),
p AS (SELECT "offset", "timestamp", CASE WHEN json_valid(value) THEN value END AS j FROM r),
c AS (
  SELECT "offset", "timestamp", j->>'$.order_id' AS order_id, j->>'$.customer_id' AS customer_id,
         j->>'$.status' AS status,
         CASE WHEN regexp_full_match(j->>'$.amount_cents', '-?[0-9]+')
              THEN TRY_CAST(j->>'$.amount_cents' AS BIGINT) END AS amount_cents,
         TRY_CAST(trim(j->>'$.placed_at') AS TIMESTAMPTZ) AS placed_at,
         TRY_CAST(trim(j->>'$.updated_at') AS TIMESTAMPTZ) AS updated_at,
         coalesce(j->>'$.__deleted' = 'true', false) AS is_delete
  FROM p WHERE j->>'$.order_id' IS NOT NULL
),
f AS (
  SELECT order_id, max("offset") FILTER (WHERE NOT is_delete) AS up_offset,
         max("offset") FILTER (WHERE is_delete) AS del_offset
  FROM c GROUP BY order_id
), cur AS (
  SELECT c.order_id, c.customer_id,
         CASE WHEN f.del_offset > f.up_offset THEN 'deleted' ELSE c.status END AS status,
         c.amount_cents, c.placed_at, c.updated_at
  FROM f JOIN c ON c.order_id = f.order_id AND c."offset" = f.up_offset
)
SELECT order_id, customer_id, status, amount_cents, placed_at, updated_at FROM cur
