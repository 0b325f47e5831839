-- The source text of each procedure that has any.
SELECT owner, object_name, string_agg(source.text, '' ORDER BY source.line NULLS LAST, source.text) AS body
FROM (
    SELECT owner, object_name, unnest(source_lines) AS source
    FROM (SELECT DISTINCT * FROM catalog_objects WHERE object_type = 'PROCEDURE')
)
GROUP BY owner, object_name
