SELECT row_number() OVER (ORDER BY batch, source_id) AS id, name
FROM (SELECT 1 AS batch, id AS source_id, name FROM students UNION ALL SELECT 2, id, name FROM student_groups)
WHERE name IS NULL OR length(name) <= 50
