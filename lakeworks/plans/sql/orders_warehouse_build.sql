-- Daily revenue mart per UTC order date and status over staged orders.
WITH stg AS (
  SELECT status, amount_cents::BIGINT AS amount_cents, placed_at
  FROM order_extracts WHERE order_id IS NOT NULL
)
SELECT CAST(placed_at AT TIME ZONE 'UTC' AS DATE) AS order_date, status,
       count(*) AS order_count,
       sum(amount_cents)::DOUBLE / 100 AS total_revenue_usd,
       sum(amount_cents)::DOUBLE / count(amount_cents) / 100 AS avg_order_value_usd,
       min(placed_at) AS first_order_at, max(placed_at) AS last_order_at
FROM stg GROUP BY 1, 2
ORDER BY order_date DESC, status
