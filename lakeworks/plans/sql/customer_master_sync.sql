-- One master record per customer e-mail from the newest images of all customer systems.
WITH records AS (
  SELECT DISTINCT ON ("offset") "offset", topic, key, "timestamp", CASE WHEN json_valid(value) THEN value::JSON END AS v
  FROM source_records WHERE topic IN ('postgres.public.customers', 'salesforce.accounts', 'stripe.customers') AND key IS NOT NULL
),
newest AS (
  SELECT * FROM records
  WHERE v->>'$.op' = 'd' OR len(json_keys(v->'$.after')) > 0
  QUALIFY row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC) = 1
),
live AS (
  SELECT "offset", topic, "timestamp", regexp_replace(lower(v->>'$.after.email'), '^\s+|\s+$', '', 'g') AS email,
         v->>'$.after.name' AS name, v->>'$.after.domain' AS domain, v->>'$.after.status' AS status
  FROM newest WHERE coalesce(v->>'$.op', '') <> 'd'
)
SELECT email, arg_max(name, "offset") AS name, arg_max(domain, "offset") AS domain, arg_max(status, "offset") AS status,
       list_sort(list(DISTINCT split_part(topic, '.', 1))) AS systems, count(*) AS records,
       count(DISTINCT regexp_replace(lower(status), '^\s+|\s+$', '', 'g')) > 1 AS status_conflict, max("timestamp") AS last_changed_at
FROM live WHERE email <> '' GROUP BY email
