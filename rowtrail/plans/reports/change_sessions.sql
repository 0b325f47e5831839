WITH marked AS (
    SELECT *, coalesce(action_time > lag(action_time) OVER own + INTERVAL 5 MINUTE, true) AS opens
    FROM students_log
    WINDOW own AS (PARTITION BY user_name ORDER BY action_time, log_id)
), assigned AS (
    SELECT *, last_value(if(opens, log_id, NULL) IGNORE NULLS) OVER own AS first_log_id
    FROM marked
    WINDOW own AS (PARTITION BY user_name ORDER BY action_time, log_id)
)
SELECT first_log_id, user_name, min(action_time) AS started_at, max(action_time) AS ended_at,
       count(*) AS n_entries, count(*) FILTER (action_type = 'DELETE') AS n_deletes
FROM assigned
GROUP BY first_log_id, user_name
