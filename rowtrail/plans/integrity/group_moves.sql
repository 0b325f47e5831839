-- One row per student who joined or left a group.
SELECT new_group_id AS group_id, action_time, true AS joined FROM students_log
WHERE action_type = 'INSERT' OR action_type = 'UPDATE' AND old_group_id IS DISTINCT FROM new_group_id
UNION ALL
SELECT old_group_id, action_time, false FROM students_log
WHERE action_type = 'DELETE' OR action_type = 'UPDATE' AND old_group_id IS DISTINCT FROM new_group_id
