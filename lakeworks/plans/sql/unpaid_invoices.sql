-- Active customers and their unpaid invoices.
WITH f AS (SELECT DISTINCT subject, predicate, object, object_is_iri FROM kg_triples)
SELECT DISTINCT t.subject AS customer, h.object AS invoice
FROM f t JOIN f s ON s.subject = t.subject JOIN f h ON h.subject = t.subject
     JOIN f p ON p.subject = h.object
WHERE t.predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND t.object = 'https://company.example/ontology#' || 'Customer' AND t.object_is_iri
  AND s.predicate = 'https://company.example/ontology#' || 'hasStatus' AND s.object = 'https://company.example/ontology#' || 'Active' AND s.object_is_iri
  AND h.predicate = 'https://company.example/ontology#' || 'hasInvoice'
  AND p.predicate = 'https://company.example/ontology#' || 'isPaid' AND p.object = 'false' AND NOT p.object_is_iri
