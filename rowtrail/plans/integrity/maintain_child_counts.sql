SELECT g.id, count(*) FILTER (joined) AS n_joined, count(*) FILTER (NOT joined) AS n_left,
       g.c_val - n_joined + n_left AS c_val
FROM student_groups g
LEFT JOIN ${group_moves} m ON m.group_id = g.id AND m.action_time >= TIMESTAMP '2025-05-03 09:42:17'
GROUP BY g.id, g.c_val
