-- Customers with three or more recent tickets and a recent failed payment.
WITH f AS (SELECT DISTINCT subject, predicate, object, object_is_iri FROM kg_triples),
tk AS (
  SELECT r.object AS c, t.subject AS t
  FROM f t JOIN f r ON r.subject = t.subject JOIN f w ON w.subject = t.subject
  WHERE t.predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND t.object = 'https://company.example/ontology#' || 'SupportTicket' AND t.object_is_iri
    AND r.predicate = 'https://company.example/ontology#' || 'raisedBy' AND w.predicate = 'https://company.example/ontology#' || 'openedAt'
    AND TRY_CAST(trim(w.object) AS TIMESTAMPTZ) BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-04-01 00:00:00+00'
), fp AS (
  SELECT p.object AS c, t.subject AS x
  FROM f t JOIN f p ON p.subject = t.subject JOIN f s ON s.subject = t.subject
       JOIN f w ON w.subject = t.subject
  WHERE t.predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND t.object = 'https://company.example/ontology#' || 'Transaction' AND t.object_is_iri
    AND p.predicate = 'https://company.example/ontology#' || 'paidBy'
    AND s.predicate = 'https://company.example/ontology#' || 'transactionStatus' AND s.object = 'failed' AND NOT s.object_is_iri
    AND w.predicate = 'https://company.example/ontology#' || 'occurredAt'
    AND TRY_CAST(trim(w.object) AS TIMESTAMPTZ) BETWEEN TIMESTAMPTZ '2026-03-02 00:00:00+00' AND TIMESTAMPTZ '2026-04-01 00:00:00+00'
)
SELECT a.c AS customer, a.tickets, b.failed_payments
FROM (SELECT c, count(DISTINCT t) AS tickets FROM tk GROUP BY c) a
JOIN (SELECT c, count(DISTINCT x) AS failed_payments FROM fp GROUP BY c) b ON a.c = b.c
WHERE a.tickets >= 3
