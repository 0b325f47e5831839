-- The student requests that take effect, found by stepping through each id's requests one at a time.
WITH RECURSIVE mine AS (SELECT * FROM ${distinct_requests} WHERE table_name = 'STUDENTS'),
queue AS (
    SELECT *, coalesce(student_id::VARCHAR, 'new ' || request_id) AS lane,
           row_number() OVER (PARTITION BY lane ORDER BY requested_at, request_id) AS turn
    FROM mine
    WHERE query_type = 'DELETE'
       OR query_type IN ('INSERT', 'UPDATE') AND NOT coalesce('name' IN gives AND length(name) > 100, false)
), steps AS (
    SELECT lane, 0::BIGINT AS turn, false AS effective, s.id IS NOT NULL AS present, s.name, s.group_id,
           s.name AS old_name, s.group_id AS old_group_id
    FROM queue q LEFT JOIN students s ON s.id = q.student_id
    WHERE q.turn = 1
    UNION ALL
    SELECT q.lane, q.turn, (q.query_type = 'INSERT') != s.present AS works,
           if(works, q.query_type != 'DELETE', s.present),
           CASE WHEN NOT works THEN s.name WHEN q.query_type != 'DELETE' THEN if('name' IN q.gives, q.name, s.name) END,
           CASE WHEN NOT works THEN s.group_id
                WHEN q.query_type != 'DELETE' THEN if('group_id' IN q.gives, q.group_id, s.group_id) END,
           s.name, s.group_id
    FROM steps s JOIN queue q ON q.lane = s.lane AND q.turn = s.turn + 1
)
SELECT q.request_id, q.requested_at, q.user_name, q.query_type, s.old_name, s.old_group_id, s.name, s.group_id,
       coalesce(q.student_id,
                (SELECT coalesce(max(id), 0) FROM (SELECT id FROM students UNION ALL SELECT student_id FROM mine))
                + count(*) FILTER (q.student_id IS NULL) OVER (ORDER BY q.requested_at, q.request_id)) AS id
FROM steps s JOIN queue q USING (lane, turn)
WHERE s.effective
