SELECT log_id, new_id AS student_id, origin.name AS from_group, target.name AS to_group, action_time
FROM students_log
JOIN student_groups origin ON origin.id = old_group_id
JOIN student_groups target ON target.id = new_group_id
WHERE action_type = 'UPDATE' AND origin.id != target.id
