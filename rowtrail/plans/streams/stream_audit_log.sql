SELECT log_id AS audit_id, 'STUDENTS' AS table_name, if(action_type = 'INSERT', new_id, old_id)::VARCHAR AS pk_value,
       if(action_type = 'INSERT', concat('name=', new_name, ', group_id=', new_group_id),
                                  concat('name=', old_name, ', group_id=', old_group_id)) AS changed_data,
       left(action_type, 1) AS operation_type, action_time AS change_time
FROM students_log
WHERE action_type IN ('INSERT', 'UPDATE', 'DELETE')
