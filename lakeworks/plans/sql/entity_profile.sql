-- Every fact about each customer with its sources and first ingestion.
SELECT subject, predicate, object, object_is_iri,
       list_sort(list_distinct(list(source))) AS sources, min(ingested_at) AS first_ingested_at
FROM kg_triples
WHERE subject IN (SELECT subject FROM kg_triples
                  WHERE predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type' AND object = 'https://company.example/ontology#' || 'Customer' AND object_is_iri)
GROUP BY subject, predicate, object, object_is_iri
