-- Live records of all source systems, with every field that records of their entity type ever had.
WITH records AS (
  SELECT DISTINCT ON ("offset") "offset", topic, key, CASE WHEN json_valid(value) THEN value::JSON END AS v,
    CASE WHEN topic IN ('postgres.public.customers', 'salesforce.accounts', 'stripe.customers')
              OR topic ILIKE '%customer%' OR topic ILIKE '%account%' THEN 'customer'
         WHEN topic ILIKE '%invoice%' THEN 'invoice' WHEN topic ILIKE '%transaction%' THEN 'transaction'
         WHEN topic ILIKE '%order%' THEN 'order' END AS entity_type
  FROM source_records WHERE key IS NOT NULL
),
changes AS (
  SELECT *, coalesce(v->>'$.op', '') = 'd' AS gone, v->'$.after' AS a FROM records
  WHERE entity_type IS NOT NULL AND (v->>'$.op' = 'd' OR len(json_keys(v->'$.after')) > 0)
),
names AS (
  SELECT entity_type, list(DISTINCT name) AS names
  FROM (SELECT entity_type, unnest(json_keys(a)) AS name FROM changes WHERE NOT gone) GROUP BY entity_type
),
newest AS (
  SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC) = 1
),
keyed AS (
  SELECT *, CASE entity_type WHEN 'customer' THEN ['email', 'domain'] WHEN 'invoice' THEN ['invoice_id', 'source']
                             WHEN 'transaction' THEN ['transaction_id', 'source'] ELSE json_keys(a) END AS key_fields
  FROM newest WHERE NOT gone
)
SELECT entity_type, topic, key AS record_key,
       'https://company.com/' || entity_type || '#' || left(sha256(array_to_string(list_transform(
         list_filter(key_fields, lambda f: list_contains(json_keys(a), f)),
         lambda f: coalesce(regexp_replace(lower(a->>('$."' || f || '"')), '^\s+|\s+$', '', 'g'), 'none')), '|')), 16) AS iri,
       "offset" AS last_offset, map(names, list_transform(names, lambda f: a->>('$."' || f || '"'))) AS fields
FROM keyed JOIN names USING (entity_type)
