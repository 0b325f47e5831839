SELECT 'exists' AS test, id, name FROM student_groups g WHERE EXISTS (FROM students s WHERE s.group_id = g.id)
UNION ALL
SELECT 'not_exists', id, name FROM student_groups g WHERE NOT EXISTS (FROM students s WHERE s.group_id = g.id)
UNION ALL
SELECT 'not_in', id, name FROM student_groups WHERE id NOT IN (SELECT group_id FROM students)
UNION ALL
SELECT 'not_in_known', id, name FROM student_groups
WHERE id NOT IN (SELECT group_id FROM students WHERE group_id IS NOT NULL)
