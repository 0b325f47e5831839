WITH touches AS (SELECT *, row_number() OVER (ORDER BY action_time, log_id) AS place FROM ${student_touches}),
own AS (
    SELECT * FROM touches
    WHERE user_name = 'ROSTER_SYNC' AND action_time >= TIMESTAMP '2025-05-03 09:42:17'
    QUALIFY place = min(place) OVER (PARTITION BY id)
), planned AS (
    SELECT *,
           CASE WHEN EXISTS (FROM touches t WHERE t.id = own.id AND t.place > own.place
                                              AND t.user_name IS DISTINCT FROM 'ROSTER_SYNC') THEN 'conflict'
                WHEN is_old THEN 'restore' ELSE 'remove' END AS action
    FROM own
)
SELECT id, log_id AS first_log_id, action,
       if(action = 'restore', old_name, NULL) AS name, if(action = 'restore', old_group_id, NULL) AS group_id
FROM planned
