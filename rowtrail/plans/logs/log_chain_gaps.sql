WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY action_time, log_id) AS place FROM ${student_touches}
)
SELECT b.id, b.log_id, a.log_id AS prev_log_id,
       CASE WHEN NOT a.is_new AND b.is_old THEN 'lost_insert'
            WHEN a.is_new AND NOT b.is_old THEN 'lost_delete'
            WHEN a.is_new AND (a.new_name IS DISTINCT FROM b.old_name OR a.new_group_id IS DISTINCT FROM b.old_group_id)
                THEN 'lost_update'
       END AS kind
FROM placed a JOIN placed b ON b.id = a.id AND b.place = a.place + 1
WHERE kind IS NOT NULL
