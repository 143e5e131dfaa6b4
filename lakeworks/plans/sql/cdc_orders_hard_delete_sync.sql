-- Orders table after the whole change topic when deletes remove rows.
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
)
SELECT order_id, customer_id, status, amount_cents, placed_at, updated_at
FROM (SELECT *, max("offset") OVER (PARTITION BY order_id) AS last_offset FROM c)
WHERE "offset" = last_offset AND NOT is_delete
