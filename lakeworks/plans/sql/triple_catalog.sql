-- Distinct triples and subjects per class and predicate.
WITH f AS (SELECT DISTINCT subject, predicate, object, object_is_iri FROM kg_triples),
cls AS (SELECT DISTINCT subject, object AS class_iri FROM f WHERE predicate = 'http://www.w3.org/1999/02/22-rdf-syntax-ns#type')
SELECT cls.class_iri, f.predicate, count(*) AS triples, count(DISTINCT f.subject) AS subjects
FROM f LEFT JOIN cls ON cls.subject = f.subject
GROUP BY cls.class_iri, f.predicate
