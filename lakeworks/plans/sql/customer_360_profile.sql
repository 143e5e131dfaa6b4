-- One profile row per operational customer.
WITH cur AS (
  SELECT * FROM order_extracts
  WHERE order_id IS NOT NULL AND order_id <> ''
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC, amount_cents DESC NULLS LAST, status DESC NULLS LAST,
             dt DESC, customer_id DESC NULLS LAST, placed_at DESC, note DESC NULLS LAST, items DESC NULLS LAST) = 1
),
f AS (SELECT DISTINCT subject, predicate, object, object_is_iri FROM kg_triples),
c AS (
  SELECT *, 'https://company.example/customer#' || substr(sha256(coalesce(regexp_replace(lower(CAST(email AS VARCHAR)), '^\s+|\s+$', '', 'g'), 'none') || '|' || coalesce(regexp_replace(lower(CAST(domain AS VARCHAR)), '^\s+|\s+$', '', 'g'), 'none')), 1, 16) AS iri
  FROM crm_customers
), o AS (
  SELECT customer_id, count(*) AS orders, sum(amount_cents)::DOUBLE / 100 AS spend_usd,
         max(placed_at) AS last_order_at
  FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
), tk AS (
  SELECT r.object AS iri, count(DISTINCT t.subject) AS tickets
  FROM f t JOIN f r ON r.subject = t.subject
  WHERE t.predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND t.object = 'https://company.example/ontology#' || 'SupportTicket' AND t.object_is_iri
    AND r.predicate = 'https://company.example/ontology#' || 'raisedBy'
  GROUP BY r.object
), up AS (
  SELECT h.subject AS iri, count(DISTINCT h.object) AS unpaid_invoices
  FROM f h JOIN f p ON p.subject = h.object
  WHERE h.predicate = 'https://company.example/ontology#' || 'hasInvoice'
    AND p.predicate = 'https://company.example/ontology#' || 'isPaid' AND p.object = 'false' AND NOT p.object_is_iri
  GROUP BY h.subject
)
SELECT c.customer_id, c.name, c.iri, coalesce(o.orders, 0) AS orders, o.spend_usd, o.last_order_at,
       coalesce(tk.tickets, 0) AS tickets, coalesce(up.unpaid_invoices, 0) AS unpaid_invoices
FROM c LEFT JOIN o ON o.customer_id = c.customer_id
       LEFT JOIN tk ON tk.iri = c.iri LEFT JOIN up ON up.iri = c.iri
