WITH documents AS (
    SELECT event_id, CASE WHEN json_valid(props) THEN if(json_type(props) = 'OBJECT', props, NULL) END AS document
    FROM events
)
SELECT event_id, document IS NOT NULL AS valid, coalesce('k' IN json_keys(document), false) AS has_k,
       if(json_type(document, '$.k') IN ('VARCHAR', 'BIGINT', 'UBIGINT'), document ->> '$.k', NULL) AS k,
       CASE WHEN document IS NOT NULL THEN coalesce(array_to_string(
           list_sort(list_distinct([name FOR name IN json_keys(document) IF name != 'k'])), ','), '')
       END AS other_keys
FROM documents
