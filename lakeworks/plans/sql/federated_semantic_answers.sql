-- Operational customers whose minted IRI is an active customer of the graph.
WITH f AS (SELECT DISTINCT subject, predicate, object, object_is_iri FROM kg_triples),
b AS (
  SELECT t.subject AS customer, min(n.object) AS name
  FROM f t JOIN f s ON s.subject = t.subject JOIN f n ON n.subject = t.subject
  WHERE t.predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND t.object = 'https://company.example/ontology#' || 'Customer' AND t.object_is_iri
    AND s.predicate = 'https://company.example/ontology#' || 'hasStatus' AND s.object = 'https://company.example/ontology#' || 'Active' AND s.object_is_iri
    AND n.predicate = 'https://company.example/ontology#' || 'hasName' AND NOT n.object_is_iri
  GROUP BY t.subject
), c AS (
  SELECT *, 'https://company.example/customer#' || substr(sha256(coalesce(regexp_replace(lower(CAST(email AS VARCHAR)), '^\s+|\s+$', '', 'g'), 'none') || '|' || coalesce(regexp_replace(lower(CAST(domain AS VARCHAR)), '^\s+|\s+$', '', 'g'), 'none')), 1, 16) AS iri
  FROM crm_customers
)
SELECT c.customer_id, c.email, c.domain, b.name, c.status, c.nation_key, b.customer
FROM c JOIN b ON b.customer = c.iri
