SELECT log_id, left(action_type, 1) AS op,
       if(op = 'I', NULL, old_id) AS old_id, if(op = 'D', NULL, new_id) AS new_id,
       if(op = 'I', NULL, old_name) AS old_name, if(op = 'D', NULL, new_name) AS new_name,
       if(op = 'I', NULL, old_group_id) AS old_group_id, if(op = 'D', NULL, new_group_id) AS new_group_id,
       action_time, user_name
FROM students_log
WHERE action_type IN ('INSERT', 'UPDATE', 'DELETE')
