-- Current orders with the customer version valid when they were placed.
WITH records AS (
  SELECT DISTINCT ON ("offset") "offset", key, "timestamp", CASE WHEN json_valid(value) THEN value::JSON END AS v
  FROM source_records WHERE topic = 'postgres.public.customers' AND key IS NOT NULL
),
changes AS (
  SELECT *, coalesce(v->>'$.op', '') = 'd' AS gone, lead("timestamp") OVER (PARTITION BY key ORDER BY "offset") AS valid_to
  FROM records WHERE v->>'$.op' = 'd' OR len(json_keys(v->'$.after')) > 0
),
versions AS (
  SELECT "offset", regexp_replace(lower(v->>'$.after.email'), '^\s+|\s+$', '', 'g') AS email, v->>'$.after.name' AS name,
         v->>'$.after.status' AS status, valid_to,
         CASE WHEN row_number() OVER (PARTITION BY key ORDER BY "offset") > 1 THEN "timestamp" END AS valid_from
  FROM changes WHERE NOT gone
),
newest AS (
  SELECT * FROM order_extracts WHERE order_id <> ''
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, amount_cents DESC NULLS LAST, status DESC NULLS LAST,
                             customer_id DESC NULLS LAST, placed_at DESC NULLS LAST) = 1
)
SELECT o.order_id, o.customer_id, o.placed_at, o.status, o.amount_cents, x."offset" AS customer_version,
       x.name AS customer_name, x.status AS customer_status
FROM newest o
LEFT JOIN crm_customers c ON c.customer_id = o.customer_id
LEFT JOIN versions x ON x.email = regexp_replace(lower(c.email), '^\s+|\s+$', '', 'g') AND x.email <> ''
  AND o.placed_at >= coalesce(x.valid_from, o.placed_at) AND (x.valid_to IS NULL OR o.placed_at < x.valid_to)
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY x."offset" DESC NULLS LAST) = 1
