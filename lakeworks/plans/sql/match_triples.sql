-- Support tickets with the customers who raised them and their names.
WITH f AS (SELECT DISTINCT subject, predicate, object, object_is_iri FROM kg_triples)
SELECT r.object AS c, n.object AS n, t.subject AS t
FROM f t JOIN f r ON r.subject = t.subject JOIN f n ON n.subject = r.object
WHERE t.predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND t.object = 'https://company.example/ontology#' || 'SupportTicket' AND t.object_is_iri
  AND r.predicate = 'https://company.example/ontology#' || 'raisedBy' AND n.predicate = 'https://company.example/ontology#' || 'hasName'
