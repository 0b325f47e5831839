SELECT id, new_name AS name, new_group_id AS group_id, log_id
FROM ${student_touches}
WHERE action_time <= TIMESTAMP '2025-05-03 09:42:17'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY action_time DESC, log_id DESC) = 1 AND is_new
