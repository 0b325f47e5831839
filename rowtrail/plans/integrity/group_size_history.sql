WITH days AS (
    SELECT group_id, action_time::DATE AS day,
           count(*) FILTER (joined) AS n_joined, count(*) FILTER (NOT joined) AS n_left
    FROM ${group_moves}
    WHERE group_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       ((SELECT count(*) FROM students s WHERE s.group_id = d.group_id)
        - (SELECT coalesce(sum(l.n_joined - l.n_left), 0) FROM days l WHERE l.group_id = d.group_id AND l.day > d.day)
       )::BIGINT AS members
FROM days d
