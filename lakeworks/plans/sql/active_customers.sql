-- Customers whose status is the Active IRI, with their names.
WITH f AS (SELECT DISTINCT subject, predicate, object, object_is_iri FROM kg_triples)
SELECT DISTINCT t.subject AS customer, n.object AS name
FROM f t JOIN f n ON n.subject = t.subject JOIN f s ON s.subject = t.subject
WHERE t.predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND t.object = 'https://company.example/ontology#' || 'Customer' AND t.object_is_iri
  AND n.predicate = 'https://company.example/ontology#' || 'hasName'
  AND s.predicate = 'https://company.example/ontology#' || 'hasStatus' AND s.object = 'https://company.example/ontology#' || 'Active' AND s.object_is_iri
