SELECT new_id AS id FROM students_log WHERE new_id IS NOT NULL EXCEPT SELECT id FROM students
