-- First pending, shipped and delivered times per order and the hours between them.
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
  SELECT order_id,
         min(updated_at) FILTER (WHERE NOT is_delete AND status = 'pending') AS first_pending_at,
         min(updated_at) FILTER (WHERE NOT is_delete AND status = 'shipped') AS first_shipped_at,
         min(updated_at) FILTER (WHERE NOT is_delete AND status = 'delivered') AS first_delivered_at,
         bool_or(is_delete) AS was_deleted
  FROM c GROUP BY order_id HAVING count(*) FILTER (WHERE NOT is_delete) > 0
)
SELECT order_id, first_pending_at, first_shipped_at, first_delivered_at,
       (epoch_us(first_shipped_at) - epoch_us(first_pending_at))::DOUBLE / 3600000000 AS hours_to_ship,
       (epoch_us(first_delivered_at) - epoch_us(first_pending_at))::DOUBLE / 3600000000 AS hours_to_deliver,
       was_deleted
FROM f
