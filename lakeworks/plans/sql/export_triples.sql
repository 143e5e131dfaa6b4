-- Triple lines with escaped literals.
SELECT DISTINCT '<' || subject || '> <' || predicate || '> ' ||
       CASE WHEN object_is_iri THEN '<' || object || '>'
            ELSE '"' || replace(replace(replace(object, '\', '\\'), '"', '\"'), chr(10), '\n') || '"' END
       || ' .' AS line
FROM (SELECT DISTINCT subject, predicate, object, object_is_iri FROM kg_triples)
