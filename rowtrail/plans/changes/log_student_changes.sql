SELECT (SELECT coalesce(max(log_id), 0) FROM students_log)
       + row_number() OVER (ORDER BY requested_at, request_id) AS log_id,
       request_id, query_type AS action_type,
       if(query_type = 'INSERT', NULL, id) AS old_id, if(query_type = 'DELETE', NULL, id) AS new_id,
       old_name, name AS new_name, old_group_id, group_id AS new_group_id, requested_at AS action_time, user_name
FROM ${effective_student_requests}
