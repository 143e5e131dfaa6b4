-- For every midnight, the orders known by then, support tickets, failed payments, and whether orders followed.
WITH days AS (
  SELECT CAST(unnest(generate_series(TIMESTAMP '2026-01-31', TIMESTAMP '2026-03-02', INTERVAL 1 DAY)) AS TIMESTAMPTZ) AS as_of
),
known AS (
  SELECT as_of, o.* FROM days JOIN order_extracts o ON o.updated_at <= as_of AND o.order_id <> ''
  QUALIFY row_number() OVER (PARTITION BY as_of, order_id ORDER BY updated_at DESC, amount_cents DESC NULLS LAST,
                             customer_id DESC NULLS LAST, placed_at DESC NULLS LAST) = 1
),
bought AS (
  SELECT customer_id, as_of, count(*) AS orders_30d, CAST(sum(amount_cents) AS BIGINT) AS spend_cents_30d
  FROM known WHERE customer_id IS NOT NULL AND placed_at BETWEEN as_of - INTERVAL 30 DAY AND as_of GROUP BY ALL
),
images AS (
  SELECT topic, "timestamp", CASE WHEN json_valid(value) THEN value->'$.after' END AS a
  FROM source_records WHERE topic IN ('salesforce.cases', 'stripe.transactions')
),
troubles AS (
  SELECT "timestamp", CASE WHEN topic = 'salesforce.cases' THEN a->>'$.case_id' END AS ticket,
         CASE WHEN topic = 'stripe.transactions' AND a->>'$.status' = 'failed' THEN a->>'$.transaction_id' END AS failed,
         regexp_replace(lower(CASE WHEN topic = 'salesforce.cases' THEN a->>'$.account_email' ELSE a->>'$.customer_email' END),
                        '^\s+|\s+$', '', 'g') AS email
  FROM images
),
counted AS (
  SELECT email, as_of, count(DISTINCT ticket) AS tickets, count(DISTINCT failed) AS failed
  FROM days JOIN troubles ON "timestamp" BETWEEN as_of - INTERVAL 30 DAY AND as_of WHERE email <> '' GROUP BY ALL
)
SELECT b.customer_id, b.as_of, b.orders_30d, b.spend_cents_30d, coalesce(t.tickets, 0) AS tickets_30d,
       coalesce(t.failed, 0) AS failed_payments_30d,
       NOT EXISTS (SELECT 1 FROM order_extracts n WHERE n.customer_id = b.customer_id AND n.order_id <> ''
                   AND n.placed_at > b.as_of AND n.placed_at <= b.as_of + INTERVAL 30 DAY) AS churned
FROM bought b
LEFT JOIN crm_customers c ON c.customer_id = b.customer_id
LEFT JOIN counted t ON t.as_of = b.as_of AND t.email = regexp_replace(lower(c.email), '^\s+|\s+$', '', 'g')
