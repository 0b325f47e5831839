WITH deleted AS (
    SELECT g.id AS group_id, g.name, r.request_id
    FROM student_groups g
    JOIN ${distinct_requests} r ON r.group_id = g.id AND r.table_name = 'GROUPS' AND r.query_type = 'DELETE'
    QUALIFY row_number() OVER (PARTITION BY g.id ORDER BY r.requested_at, r.request_id) = 1
)
SELECT 'GROUPS' AS table_name, group_id AS id, name, group_id, request_id FROM deleted
UNION ALL
SELECT 'STUDENTS', s.id, s.name, group_id, request_id FROM students s JOIN deleted USING (group_id)
