WITH RECURSIVE departures AS (
    SELECT *, row_number() OVER (ORDER BY action_time, log_id) AS place
    FROM students_log
    WHERE action_type = 'DELETE' OR action_type = 'UPDATE' AND old_id != new_id
), links AS (
    SELECT r.log_id, r.old_id, r.new_id, s.log_id AS successor, s.action_type AS successor_action
    FROM departures r ASOF LEFT JOIN departures s ON s.old_id = r.new_id AND r.place < s.place
    WHERE r.action_type = 'UPDATE'
), walk AS (
    SELECT log_id, old_id, new_id AS final_id, 1 AS hops, successor, successor_action FROM links
    UNION ALL
    SELECT w.log_id, w.old_id, l.new_id, w.hops + 1, l.successor, l.successor_action
    FROM walk w JOIN links l ON l.log_id = w.successor
)
SELECT log_id, old_id, final_id, hops, successor IS NOT NULL AS deleted
FROM walk
WHERE successor_action IS DISTINCT FROM 'UPDATE'
