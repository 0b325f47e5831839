SELECT g.id, g.c_val AS stored, count(s.id) AS actual, g.c_val - count(s.id) AS drift
FROM student_groups g LEFT JOIN students s ON s.group_id = g.id
GROUP BY g.id, g.c_val
HAVING g.c_val IS DISTINCT FROM count(s.id)
