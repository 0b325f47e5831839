SELECT group_id, sum(delta)::BIGINT AS members
FROM (
    SELECT new_group_id AS group_id, 1 AS delta FROM students_log WHERE action_type IN ('INSERT', 'UPDATE')
    UNION ALL
    SELECT old_group_id, -1 FROM students_log WHERE action_type IN ('UPDATE', 'DELETE')
)
WHERE group_id IS NOT NULL
GROUP BY group_id
