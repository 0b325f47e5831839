WITH RECURSIVE obsolete AS (FROM ${paired_objects} WHERE NOT in_dev),
tables AS (SELECT *, count(*) OVER (PARTITION BY pair_id) AS n_tables FROM obsolete WHERE object_type = 'TABLE'),
edges AS (
    SELECT c.pair_id, c.n_tables, e.table_name AS child, e.depends_on AS parent
    FROM ${fk_dependency_edges} e
    JOIN tables c ON c.prod = e.owner AND c.object_name = e.table_name
    JOIN tables p ON p.pair_id = c.pair_id AND p.object_name = e.depends_on
    WHERE e.table_name != e.depends_on
), paths AS (
    -- A path with as many steps as there are tables has gone through a cycle.
    SELECT pair_id, parent, n_tables, 1::BIGINT AS steps FROM edges
    UNION
    SELECT e.pair_id, e.parent, e.n_tables, least(steps + 1, e.n_tables)
    FROM paths p JOIN edges e ON e.pair_id = p.pair_id AND e.child = p.parent
), heights AS (
    SELECT pair_id, 'TABLE' AS object_type, parent AS object_name, max(steps) AS height FROM paths GROUP BY ALL
)
SELECT pair_id, object_type, object_name,
       row_number() OVER (PARTITION BY pair_id ORDER BY object_type DESC, coalesce(height, 0), object_name) AS position,
       'DROP ' || object_type || ' "' || prod || '"."' || object_name || '";' AS ddl
FROM obsolete LEFT JOIN heights USING (pair_id, object_type, object_name)
