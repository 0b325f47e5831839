WITH april AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS n_entries,
           row_number() OVER (PARTITION BY id ORDER BY action_time, log_id) AS place
    FROM ${student_touches}
    WHERE action_time >= TIMESTAMP '2025-04-01' AND action_time < TIMESTAMP '2025-05-01'
)
SELECT coalesce(b.id, a.id) AS id, CASE WHEN b.id IS NULL THEN 'I' WHEN a.id IS NULL THEN 'D' ELSE 'U' END AS op,
       b.old_name, a.new_name, b.old_group_id, a.new_group_id, coalesce(b.n_entries, a.n_entries) AS n_entries
FROM (SELECT * FROM april WHERE place = 1 AND is_old) b
FULL JOIN (SELECT * FROM april WHERE place = n_entries AND is_new) a ON a.id = b.id
WHERE b.id IS DISTINCT FROM a.id
   OR b.old_name IS DISTINCT FROM a.new_name
   OR b.old_group_id IS DISTINCT FROM a.new_group_id
