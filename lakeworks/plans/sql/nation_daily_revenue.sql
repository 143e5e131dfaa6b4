-- Daily orders, revenue and customers per nation.
WITH cur AS (
  SELECT * FROM order_extracts
  WHERE order_id IS NOT NULL AND order_id <> ''
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, amount_cents DESC NULLS LAST, status DESC NULLS LAST,
             dt DESC, customer_id DESC NULLS LAST, placed_at DESC, note DESC NULLS LAST, items DESC NULLS LAST) = 1
)
SELECT n.n_name AS nation_name, CAST(cur.placed_at AT TIME ZONE 'UTC' AS DATE) AS order_date,
       count(*) AS order_count, sum(cur.amount_cents)::DOUBLE / 100 AS revenue_usd,
       count(DISTINCT cur.customer_id) AS customers
FROM cur JOIN crm_customers c ON c.customer_id = cur.customer_id
         JOIN nation n ON n.n_nationkey = c.nation_key
GROUP BY 1, 2
