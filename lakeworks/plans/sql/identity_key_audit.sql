-- Reviewed pairs that a key joins or keeps apart.
WITH images AS (
  SELECT "offset", CASE topic WHEN 'postgres.public.customers' THEN 'postgres' WHEN 'salesforce.accounts' THEN 'salesforce'
                              WHEN 'stripe.customers' THEN 'stripe' END AS system,
         CASE WHEN json_valid(value) THEN value->'$.after' END AS a
  FROM source_records
),
ids AS (
  SELECT system, CASE system WHEN 'postgres' THEN a->>'$.id' WHEN 'salesforce' THEN a->>'$.account_id' ELSE a->>'$.stripe_id' END AS id,
         "offset", a
  FROM images WHERE system IS NOT NULL
),
newest AS (SELECT system, id, arg_max(a, "offset") AS a FROM ids WHERE id IS NOT NULL GROUP BY ALL),
fields AS (
  SELECT system, id, f AS field, coalesce(regexp_replace(lower(a->>('$.' || f)), '^\s+|\s+$', '', 'g'), 'none') AS text
  FROM newest, (SELECT unnest(['email', 'domain', 'name']) AS f) WHERE list_contains(json_keys(a), f)
  UNION ALL
  SELECT 'crm', customer_id, f, coalesce(regexp_replace(lower(CASE f WHEN 'email' THEN email WHEN 'domain' THEN domain ELSE name END),
                                                        '^\s+|\s+$', '', 'g'), 'none')
  FROM crm_customers, (SELECT unnest(['email', 'domain', 'name']) AS f)
),
known AS (SELECT system, id FROM newest UNION ALL SELECT 'crm', customer_id FROM crm_customers),
choices AS (SELECT unnest(['email+domain', 'email', 'name+domain']) AS key_fields),
texts AS (
  SELECT k.system, k.id, c.key_fields,
         coalesce(string_agg(f.text, '|' ORDER BY list_position(string_split(c.key_fields, '+'), f.field)), '') AS text
  FROM known k CROSS JOIN choices c
  LEFT JOIN fields f ON f.system = k.system AND f.id = k.id AND list_contains(string_split(c.key_fields, '+'), f.field)
  GROUP BY ALL
),
reviews AS (
  SELECT *, (left_system, left_id) <= (right_system, right_id) AS in_order FROM match_reviews WHERE decision IN ('same', 'different')
),
pairs AS (
  SELECT CASE WHEN in_order THEN left_system ELSE right_system END AS a_system, CASE WHEN in_order THEN left_id ELSE right_id END AS a_id,
         CASE WHEN in_order THEN right_system ELSE left_system END AS b_system, CASE WHEN in_order THEN right_id ELSE left_id END AS b_id,
         decision
  FROM reviews
  QUALIFY row_number() OVER (PARTITION BY a_system, a_id, b_system, b_id ORDER BY reviewed_at DESC, review_id DESC) = 1
),
joined AS (
  SELECT a.key_fields, a.text = b.text AS joined, decision = 'same' AS same
  FROM pairs p JOIN texts a ON a.system = a_system AND a.id = a_id
               JOIN texts b ON b.system = b_system AND b.id = b_id AND b.key_fields = a.key_fields
),
counts AS (
  SELECT c.key_fields, count(*) FILTER (WHERE joined AND same) AS joined_same, count(*) FILTER (WHERE joined AND NOT same) AS joined_different,
         count(*) FILTER (WHERE NOT joined AND same) AS apart_same, count(*) FILTER (WHERE NOT joined AND NOT same) AS apart_different
  FROM choices c LEFT JOIN joined j ON j.key_fields = c.key_fields GROUP BY c.key_fields
)
SELECT *, joined_same / nullif(joined_same + joined_different, 0) AS precision, joined_same / nullif(joined_same + apart_same, 0) AS recall
FROM counts
