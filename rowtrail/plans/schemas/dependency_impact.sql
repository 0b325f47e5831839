WITH RECURSIVE edges AS (
    SELECT DISTINCT [owner, table_name] AS child, [r_owner, r_table_name] AS parent FROM ${resolved_keys}
), reached (ancestor, dependent, distance) USING KEY (ancestor, dependent) AS (
    SELECT parent, child, 1 FROM edges
    UNION ALL
    SELECT r.ancestor, e.child, r.distance + 1
    FROM reached r JOIN edges e ON e.parent = r.dependent
    ANTI JOIN recurring.reached k ON k.ancestor = r.ancestor AND k.dependent = e.child
)
SELECT ancestor[1] AS owner, ancestor[2] AS table_name, count(*) FILTER (distance = 1) AS n_direct, count(*) AS n_total,
       count(DISTINCT dependent[1]) AS n_schemas, max(distance) AS max_distance
FROM reached
WHERE dependent != ancestor
GROUP BY ancestor
