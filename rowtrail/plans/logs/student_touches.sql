-- One row per log entry and student id that it has as its old row, its new row or both.
SELECT id, side.is_old, side.is_new, students_log.*
FROM (
    SELECT log_id, id, bool_or(is_old) AS is_old, bool_or(NOT is_old) AS is_new
    FROM (
        SELECT log_id, old_id AS id, true AS is_old FROM students_log WHERE action_type IN ('UPDATE', 'DELETE')
        UNION ALL
        SELECT log_id, new_id, false FROM students_log WHERE action_type IN ('INSERT', 'UPDATE')
    )
    WHERE id IS NOT NULL
    GROUP BY log_id, id
) side
JOIN students_log USING (log_id)
