-- Each table with every table that it reaches inside its schema, itself if on a cycle, and the fewest steps.
WITH RECURSIVE edges AS ${fk_dependency_edges},
reached (owner, table_name, ancestor, distance) USING KEY (owner, table_name, ancestor) AS (
    SELECT owner, table_name, depends_on, 1 FROM edges
    UNION ALL
    SELECT r.owner, r.table_name, e.depends_on, r.distance + 1
    FROM reached r JOIN edges e ON e.owner = r.owner AND e.table_name = r.ancestor
    ANTI JOIN recurring.reached k ON k.owner = r.owner AND k.table_name = r.table_name AND k.ancestor = e.depends_on
)
FROM reached
