-- Every order row with nation 1 attached.
SELECT o.order_id, o.amount_cents::DOUBLE / 100 AS amount_usd, n.n_name AS nation_name
FROM order_extracts o, nation n
WHERE o.order_id IS NOT NULL AND n.n_nationkey = 1
