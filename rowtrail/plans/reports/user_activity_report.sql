WITH entries AS (
    SELECT *, action_type = 'UPDATE' AS updated, old_name IS DISTINCT FROM new_name AS renamed,
           old_group_id IS DISTINCT FROM new_group_id AS moved, old_id IS DISTINCT FROM new_id AS renumbered
    FROM students_log
    WHERE action_type IN ('INSERT', 'UPDATE', 'DELETE')
)
SELECT user_name, count(*) FILTER (action_type = 'INSERT') AS n_insert, count(*) FILTER (updated) AS n_update,
       count(*) FILTER (action_type = 'DELETE') AS n_delete, count(*) FILTER (updated AND renamed) AS n_renamed,
       count(*) FILTER (updated AND moved) AS n_moved, count(*) FILTER (updated AND renumbered) AS n_renumbered,
       count(*) FILTER (updated AND NOT (renamed OR moved OR renumbered)) AS n_unchanged,
       len(list_distinct(list(old_id) || list(new_id))) AS n_students,
       min(action_time) AS first_time, max(action_time) AS last_time
FROM entries
GROUP BY user_name
