-- Failing-row counts of the raw order checks.
WITH e AS (SELECT * FROM order_extracts)
SELECT 'order_id_null' AS check_name, count(*) FILTER (WHERE order_id IS NULL) AS failing FROM e
UNION ALL SELECT 'order_id_empty', count(*) FILTER (WHERE order_id = '') FROM e
UNION ALL SELECT 'order_id_padded', count(*) FILTER (WHERE order_id <> trim(order_id)) FROM e
UNION ALL SELECT 'order_id_duplicate', count(*) FROM (
  SELECT order_id FROM e WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL SELECT 'customer_id_null', count(*) FILTER (WHERE customer_id IS NULL) FROM e
UNION ALL SELECT 'customer_id_unknown', count(*) FROM e
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM crm_customers)
UNION ALL SELECT 'amount_null', count(*) FILTER (WHERE amount_cents IS NULL) FROM e
UNION ALL SELECT 'amount_not_positive', count(*) FILTER (WHERE amount_cents <= 0) FROM e
UNION ALL SELECT 'amount_over_int32', count(*) FILTER (WHERE amount_cents > 2147483647) FROM e
UNION ALL SELECT 'status_not_allowed', count(*) FILTER (
  WHERE status IS NOT NULL AND status NOT IN ('pending', 'confirmed', 'shipped', 'delivered', 'cancelled')) FROM e
UNION ALL SELECT 'items_null', count(*) FILTER (WHERE items IS NULL) FROM e
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM e) - (SELECT count(*) FROM (SELECT DISTINCT * FROM e))
UNION ALL SELECT 'late_extract', count(*) FILTER (
  WHERE CAST(dt AS DATE) > CAST(updated_at AT TIME ZONE 'UTC' AS DATE) + 1) FROM e
