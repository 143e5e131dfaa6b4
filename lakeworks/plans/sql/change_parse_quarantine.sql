-- Change and event records that cannot be used, with the first reason that applies.
WITH r AS (
  SELECT 'order_changes' AS "table", "offset", value, 'iso' AS kind
  FROM (SELECT DISTINCT ON ("offset") * FROM order_changes)
  UNION ALL
  SELECT 'order_events', "offset", value, 'millis'
  FROM (SELECT DISTINCT ON ("offset") * FROM order_events)
), t AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM r WHERE value IS NOT NULL
), t2 AS (
  SELECT *, json_type(j, '$.amount_cents') AS a_type, j->>'$.amount_cents' AS a_text,
         json_type(j, '$.placed_at') AS t_type, j->>'$.placed_at' AS t_text
  FROM (SELECT *, CASE WHEN is_obj THEN value END AS j FROM t)
), t3 AS (
  SELECT "table", "offset", value, CASE
    WHEN NOT is_obj THEN 'unparseable'
    WHEN j->>'$.order_id' IS NULL THEN 'missing_key'
    WHEN a_type IS NOT NULL AND a_type <> 'NULL' AND NOT (
         a_type IN ('BIGINT', 'UBIGINT')
         OR (a_type = 'VARCHAR' AND regexp_full_match(a_text, '-?[0-9]+'))) THEN 'bad_amount'
    WHEN t_type IS NOT NULL AND t_type <> 'NULL' AND NOT (CASE WHEN kind = 'iso'
         THEN t_type = 'VARCHAR' AND TRY_CAST(trim(t_text) AS TIMESTAMPTZ) IS NOT NULL
         ELSE t_type IN ('BIGINT', 'UBIGINT')
              OR (t_type = 'VARCHAR' AND regexp_full_match(t_text, '-?[0-9]+')) END) THEN 'bad_time'
  END AS reason
  FROM t2
)
SELECT "table", "offset", reason, value FROM t3 WHERE reason IS NOT NULL
