WITH earliest AS (
    SELECT * FROM ${student_touches}
    WHERE action_time >= TIMESTAMP '2025-05-03 09:42:17'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY action_time, log_id) = 1
)
SELECT id, name, group_id FROM students ANTI JOIN earliest USING (id)
UNION ALL
SELECT id, old_name, old_group_id FROM earliest WHERE is_old
