-- Customers, names, invoices and amounts, sorted by customer name.
WITH f AS (SELECT DISTINCT subject, predicate, object, object_is_iri FROM kg_triples)
SELECT t.subject AS customer, n.object AS customerName, h.object AS invoice, a.object AS amount
FROM f t JOIN f n ON n.subject = t.subject JOIN f h ON h.subject = t.subject
     JOIN f a ON a.subject = h.object
WHERE t.predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND t.object = 'https://company.example/ontology#' || 'Customer' AND t.object_is_iri
  AND n.predicate = 'https://company.example/ontology#' || 'hasName' AND h.predicate = 'https://company.example/ontology#' || 'hasInvoice'
  AND a.predicate = 'https://company.example/ontology#' || 'amount'
ORDER BY customerName, customer, invoice, amount
