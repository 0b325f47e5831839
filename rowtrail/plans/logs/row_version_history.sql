SELECT log_id, id, count(*) FILTER (is_new) OVER history AS version, new_name AS name, new_group_id AS group_id,
       action_time AS valid_from, lead(action_time) OVER history AS valid_to
FROM ${student_touches}
WINDOW history AS (PARTITION BY id ORDER BY action_time, log_id)
QUALIFY is_new
