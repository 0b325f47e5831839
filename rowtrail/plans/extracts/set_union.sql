SELECT group_id FROM students
UNION SELECT old_group_id FROM students_log
UNION SELECT new_group_id FROM students_log
EXCEPT SELECT id FROM student_groups
EXCEPT SELECT NULL
