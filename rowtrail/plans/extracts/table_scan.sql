SELECT * FROM students_log
