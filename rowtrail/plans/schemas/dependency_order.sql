WITH RECURSIVE ancestors AS ${ancestor_distances},
cyclic AS (SELECT owner, table_name FROM ancestors WHERE ancestor = table_name),
stuck AS (
    SELECT DISTINCT owner, table_name FROM ancestors WHERE (owner, ancestor) IN (FROM cyclic)
), acyclic AS (FROM ${fk_dependency_edges} ANTI JOIN stuck USING (owner, table_name)),
paths AS (
    SELECT owner, table_name, 1 AS steps FROM acyclic
    UNION
    SELECT e.owner, e.table_name, steps + 1
    FROM paths p JOIN acyclic e ON e.owner = p.owner AND e.depends_on = p.table_name
), placed AS (
    SELECT pair_id, t.table_name,
           CASE WHEN (dev, t.table_name) IN (FROM cyclic) THEN 'cyclic'
                WHEN (dev, t.table_name) IN (FROM stuck) THEN 'blocked' ELSE 'ordered' END AS state,
           (SELECT coalesce(max(steps), 0) FROM paths p WHERE p.owner = dev AND p.table_name = t.table_name) AS steps
    FROM ${dependency_closure} t JOIN ${known_pairs} USING (pair_id)
)
SELECT pair_id, table_name, state, if(state = 'ordered', steps, NULL) AS level,
       row_number() OVER (
           PARTITION BY pair_id ORDER BY list_position(['ordered', 'cyclic', 'blocked'], state), steps, table_name
       ) AS position
FROM placed
