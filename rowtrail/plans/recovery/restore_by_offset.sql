WITH wanted AS (
    SELECT id, is_old, if(is_old, old_name, NULL) AS name, if(is_old, old_group_id, NULL) AS group_id
    FROM ${student_touches}
    WHERE action_time >= TIMESTAMP '2025-06-01' - INTERVAL 30 SECOND
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY action_time, log_id) = 1
)
SELECT w.id, CASE WHEN s.id IS NULL THEN 'INSERT' WHEN w.is_old THEN 'UPDATE' ELSE 'DELETE' END AS action_type,
       s.name AS old_name, w.name AS new_name, s.group_id AS old_group_id, w.group_id AS new_group_id,
       TIMESTAMP '2025-06-01' AS action_time
FROM wanted w LEFT JOIN students s ON s.id = w.id
WHERE w.is_old != (s.id IS NOT NULL) OR s.name IS DISTINCT FROM w.name OR s.group_id IS DISTINCT FROM w.group_id
