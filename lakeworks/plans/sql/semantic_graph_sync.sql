-- Facts that the newest image of any source record states.
WITH records AS (
  SELECT DISTINCT ON ("offset") "offset", topic, key, CASE WHEN json_valid(value) THEN value::JSON END AS v
  FROM source_records WHERE key IS NOT NULL
),
newest AS (
  SELECT * FROM records
  WHERE v->>'$.op' = 'd' OR len(json_keys(v->'$.after')) > 0
  QUALIFY row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC) = 1
),
live AS (
  SELECT topic, key, split_part(topic, '.', 1) AS source, v->'$.after' AS a,
         CASE WHEN topic ILIKE '%customer%' OR topic ILIKE '%account%' THEN 'customer' WHEN topic ILIKE '%invoice%' THEN 'invoice'
              WHEN topic ILIKE '%transaction%' THEN 'transaction' WHEN topic ILIKE '%order%' THEN 'order' END AS kind
  FROM newest WHERE coalesce(v->>'$.op', '') <> 'd'
),
fields AS (
  SELECT topic, key, source, kind, a, unnest(json_keys(a)) AS field, generate_subscripts(json_keys(a), 1) AS place
  FROM live WHERE kind IS NOT NULL
),
keyed AS (
  SELECT *, a->>('$."' || field || '"') AS text,
         CASE kind WHEN 'customer' THEN list_position(['email', 'domain'], field) WHEN 'invoice' THEN list_position(['invoice_id', 'source'], field)
                   WHEN 'transaction' THEN list_position(['transaction_id', 'source'], field) ELSE place END AS key_place
  FROM fields
),
named AS (
  SELECT *, 'https://company.com/' || kind || '#' || substr(sha256(coalesce(string_agg(
              coalesce(regexp_replace(lower(text), '^\s+|\s+$', '', 'g'), 'none'), '|' ORDER BY key_place)
              FILTER (WHERE key_place > 0) OVER (PARTITION BY topic, key), '')), 1, 16) AS subject
  FROM keyed
),
facts AS (
  SELECT subject, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AS predicate,
         'https://company.com/ontology#' || upper(kind[1]) || kind[2:] AS object, true AS object_is_iri, source FROM named
  UNION ALL
  SELECT subject, 'https://company.com/ontology#' || split_part(field, '_', 1) ||
         array_to_string([upper(p[1]) || p[2:] FOR p IN string_split(field, '_')[2:]], ''), text, false, source
  FROM named WHERE text IS NOT NULL AND field <> 'iri' AND field NOT LIKE '\_%' ESCAPE '\'
)
SELECT subject, predicate, object, object_is_iri, list_sort(list(DISTINCT source)) AS sources
FROM facts GROUP BY ALL
