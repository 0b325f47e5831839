WITH roots AS (FROM ${paired_objects} WHERE object_type = 'TABLE' AND reason IN ('missing', 'changed'))
SELECT pair_id, table_name, arg_min(reason, distance) AS reason, min(distance) AS distance
FROM (
    SELECT pair_id, object_name AS table_name, reason, 0 AS distance FROM roots
    UNION ALL
    SELECT pair_id, ancestor, 'dependency', distance
    FROM roots JOIN ${ancestor_distances} a ON a.owner = dev AND a.table_name = object_name
)
GROUP BY pair_id, table_name
