-- The seven declared data tests of the warehouse build: failing rows per
-- test; for uniqueness, the number of order ids held by several rows.
WITH mart AS (
  SELECT CAST(placed_at AT TIME ZONE 'UTC' AS DATE) AS order_date, status, count(*) AS order_count,
         sum(amount_cents::BIGINT)::DOUBLE / 100 AS total_revenue_usd
  FROM order_extracts WHERE order_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT 'raw_order_id_not_null' AS check_name, count_if(order_id IS NULL) AS failing FROM order_extracts
UNION ALL SELECT 'raw_customer_id_not_null', count_if(customer_id IS NULL) FROM order_extracts
UNION ALL SELECT 'raw_amount_cents_not_null', count_if(amount_cents IS NULL) FROM order_extracts
UNION ALL SELECT 'raw_order_id_unique', count(*) FROM (
  SELECT order_id FROM order_extracts WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'mart_order_date_not_null', count_if(order_date IS NULL) FROM mart
UNION ALL SELECT 'mart_order_count_not_null', count_if(order_count IS NULL) FROM mart
UNION ALL SELECT 'mart_total_revenue_usd_not_null', count_if(total_revenue_usd IS NULL) FROM mart
