WITH RECURSIVE queue AS (
    SELECT request_id, group_id, if('name' IN gives, name, NULL) AS name,
           row_number() OVER (ORDER BY requested_at, request_id) AS turn
    FROM ${distinct_requests}
    WHERE table_name = 'GROUPS' AND query_type = 'INSERT'
), steps AS (
    SELECT 0::BIGINT AS turn, '' AS outcome, coalesce(list(id), []) AS ids, coalesce(list(name), []) AS names
    FROM student_groups
    UNION ALL
    SELECT q.turn,
           CASE WHEN length(q.name) > 100 THEN 'too_long'
                WHEN list_contains(ids, q.group_id) THEN 'duplicate_id'
                WHEN list_contains(names, q.name) THEN 'duplicate_name'
                ELSE 'inserted' END AS verdict,
           if(verdict = 'inserted', list_append(ids, q.group_id), ids),
           if(verdict = 'inserted', list_append(names, q.name), names)
    FROM steps s JOIN queue q ON q.turn = s.turn + 1
)
SELECT request_id, outcome,
       CASE WHEN outcome = 'inserted' THEN coalesce(
           group_id,
           (SELECT coalesce(max(id), 0) FROM (SELECT id FROM student_groups UNION ALL SELECT group_id FROM queue))
           + count(*) FILTER (outcome = 'inserted' AND group_id IS NULL) OVER (ORDER BY turn))
       END AS id,
       name
FROM steps JOIN queue USING (turn)
