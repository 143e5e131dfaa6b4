-- Lateness of order events per UTC day of placement.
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
),
l AS (
  SELECT CAST(epoch_ms(placed_ms) AS DATE) AS event_date,
         (epoch_us("timestamp") - placed_ms * 1000)::DOUBLE / 1000000 AS lateness_s
  FROM e WHERE placed_ms IS NOT NULL
)
SELECT event_date, count(*) AS events, count(*) FILTER (WHERE lateness_s > 3600) AS late_1h,
       (count(*) FILTER (WHERE lateness_s > 3600))::DOUBLE / count(*) AS p_late,
       max(lateness_s) AS max_lateness_s
FROM l GROUP BY event_date
