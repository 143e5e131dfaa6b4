-- Customers and current orders as triples, each order linked to its customer.
WITH cur AS (
  SELECT * FROM order_extracts WHERE order_id <> ''
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, amount_cents DESC NULLS LAST,
    status DESC NULLS LAST, customer_id DESC NULLS LAST, placed_at DESC NULLS LAST) = 1
), c AS (
  SELECT *, 'https://company.com/customer#' || substr(sha256(coalesce(regexp_replace(lower(email), '^\s+|\s+$', '', 'g'), 'none') || '|' ||
    coalesce(regexp_replace(lower(domain), '^\s+|\s+$', '', 'g'), 'none')), 1, 16) AS iri FROM crm_customers
), o AS (
  SELECT *, 'https://company.com/order#' || substr(sha256(coalesce(regexp_replace(lower(order_id), '^\s+|\s+$', '', 'g'), 'none')), 1, 16) AS iri FROM cur
), facts AS (
  SELECT iri AS subject, 'crm_customers' AS source, unnest([
    {'p': 'customerId', 'o': customer_id}, {'p': 'email', 'o': email}, {'p': 'domain', 'o': domain},
    {'p': 'name', 'o': name}, {'p': 'status', 'o': status}, {'p': 'nationKey', 'o': nation_key::VARCHAR},
    {'p': 'signupAt', 'o': strftime(signup_at, '%Y-%m-%dT%H:%M:%S.%fZ')},
    {'p': 'updatedAt', 'o': strftime(updated_at, '%Y-%m-%dT%H:%M:%S.%fZ')}]) AS f FROM c
  UNION ALL
  SELECT iri, 'order_extracts', unnest([
    {'p': 'orderId', 'o': order_id}, {'p': 'customerId', 'o': customer_id}, {'p': 'status', 'o': status},
    {'p': 'amountCents', 'o': amount_cents::VARCHAR},
    {'p': 'placedAt', 'o': strftime(placed_at, '%Y-%m-%dT%H:%M:%S.%fZ')}]) FROM o
)
SELECT subject, 'https://company.com/ontology#' || f.p AS predicate, f.o AS object, false AS object_is_iri, source
FROM facts WHERE f.o IS NOT NULL
UNION
SELECT iri, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'https://company.com/ontology#Customer', true,
       'crm_customers' FROM c
UNION
SELECT iri, 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type', 'https://company.com/ontology#Order', true,
       'order_extracts' FROM o
UNION
SELECT o.iri, 'https://company.com/ontology#placedBy', c.iri, true, 'order_extracts' FROM o JOIN c USING (customer_id)
