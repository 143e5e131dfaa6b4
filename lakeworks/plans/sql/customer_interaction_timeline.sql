-- Interactions of every customer in time order.
WITH images AS (
  SELECT "offset", topic, "timestamp", CASE WHEN json_valid(value) THEN value->'$.after' END AS a FROM source_records
),
fields AS (
  SELECT "offset", topic, "timestamp",
    CASE topic WHEN 'stripe.invoices' THEN 'invoice' WHEN 'stripe.transactions' THEN 'payment'
               WHEN 'salesforce.cases' THEN 'ticket' WHEN 'postgres.public.orders' THEN 'order' END AS kind,
    CASE topic WHEN 'stripe.invoices' THEN a->>'$.invoice_id' WHEN 'stripe.transactions' THEN a->>'$.transaction_id'
               WHEN 'salesforce.cases' THEN a->>'$.case_id' WHEN 'postgres.public.orders' THEN a->>'$.order_id' END AS reference,
    CASE topic WHEN 'salesforce.cases' THEN a->>'$.account_email' ELSE a->>'$.customer_email' END AS email,
    CASE topic WHEN 'postgres.public.orders' THEN a->>'$.amount_cents' WHEN 'salesforce.cases' THEN NULL
               ELSE a->>'$.amount' END AS amount
  FROM images
),
records AS (
  SELECT arg_max_null(email, "offset") AS email, arg_min("timestamp", "offset") AS happened_at, kind, topic AS source, reference,
         TRY_CAST(arg_max_null(amount, "offset") AS BIGINT) AS amount_cents
  FROM fields WHERE kind IS NOT NULL AND reference IS NOT NULL GROUP BY kind, topic, reference
),
newest AS (
  SELECT * FROM order_extracts WHERE order_id <> ''
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, amount_cents DESC NULLS LAST,
                             customer_id DESC NULLS LAST, placed_at DESC NULLS LAST) = 1
),
interactions AS (
  SELECT * FROM records
  UNION ALL
  SELECT c.email, o.placed_at, 'order', 'order_extracts', o.order_id, o.amount_cents
  FROM newest o JOIN crm_customers c ON c.customer_id = o.customer_id
),
known AS (
  SELECT * REPLACE (regexp_replace(lower(email), '^\s+|\s+$', '', 'g') AS email) FROM interactions
)
SELECT email, row_number() OVER w AS position, happened_at, lag(happened_at) OVER w AS previous_at, kind, source, reference, amount_cents
FROM known WHERE email <> ''
WINDOW w AS (PARTITION BY email ORDER BY happened_at, source, reference)
