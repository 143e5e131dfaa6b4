-- Daily customer feature snapshots from 2026-01-02 to 2026-04-01.
WITH cur AS (
  SELECT * FROM order_extracts
  WHERE order_id IS NOT NULL AND order_id <> ''
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, amount_cents DESC NULLS LAST, status DESC NULLS LAST,
             dt DESC, customer_id DESC NULLS LAST, placed_at DESC, note DESC NULLS LAST, items DESC NULLS LAST) = 1
),
days AS (SELECT d::DATE AS as_of_day FROM range(DATE '2026-01-02', DATE '2026-04-02', INTERVAL 1 DAY) t(d)),
w AS (
  SELECT days.as_of_day, c.customer_id, c.amount_cents, c.placed_at, c.order_id, c.status
  FROM days JOIN cur c
    ON c.customer_id IS NOT NULL
   AND c.placed_at >= (days.as_of_day - 30)::TIMESTAMP AT TIME ZONE 'UTC'
   AND c.placed_at <= days.as_of_day::TIMESTAMP AT TIME ZONE 'UTC'
)
SELECT customer_id, as_of_day::TIMESTAMP AT TIME ZONE 'UTC' AS as_of, count(*) AS order_count_30d,
       sum(amount_cents)::DOUBLE / 100 AS total_spend_usd_30d,
       sum(amount_cents)::DOUBLE / count(amount_cents) / 100 AS avg_order_value_usd,
       first(status ORDER BY placed_at, order_id) AS preferred_status
FROM w GROUP BY customer_id, as_of_day
