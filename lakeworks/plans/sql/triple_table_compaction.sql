-- One row per distinct fact with its sources, assertions and ingestion range.
SELECT subject, predicate, object, object_is_iri,
       list_sort(list_distinct(list(source))) AS sources, count(*) AS assertions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM kg_triples
GROUP BY subject, predicate, object, object_is_iri
