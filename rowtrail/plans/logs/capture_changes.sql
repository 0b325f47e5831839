WITH earlier AS (
    SELECT id, new_name AS name, new_group_id AS group_id
    FROM ${student_touches}
    WHERE action_time <= TIMESTAMP '2025-05-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY action_time DESC, log_id DESC) = 1 AND is_new
)
SELECT coalesce(e.id, s.id) AS id, row_number() OVER (ORDER BY coalesce(e.id, s.id)) AS change_id,
       CASE WHEN e.id IS NULL THEN 'I' WHEN s.id IS NULL THEN 'D' ELSE 'U' END AS op,
       e.name AS old_name, s.name AS new_name, e.group_id AS old_group_id, s.group_id AS new_group_id,
       TIMESTAMP '2025-06-01' AS change_time, 'SNAPSHOT' AS user_name
FROM earlier e FULL JOIN students s ON s.id = e.id
WHERE e.id IS DISTINCT FROM s.id OR e.name IS DISTINCT FROM s.name OR e.group_id IS DISTINCT FROM s.group_id
