SELECT s.id AS student_id, s.name AS student_name, s.group_id, g.name AS group_name
FROM students s JOIN student_groups g ON g.id = s.group_id
