WITH ancestors AS ${ancestor_distances},
cycles AS (
    SELECT a.owner AS dev, a.table_name, min(a.ancestor) AS cycle_name, count(*) AS cycle_size
    FROM ancestors a JOIN ancestors b ON b.owner = a.owner AND b.table_name = a.ancestor AND b.ancestor = a.table_name
    GROUP BY ALL
)
SELECT pair_id, table_name, cycle_name, cycle_size
FROM ${dependency_closure} JOIN ${known_pairs} USING (pair_id) JOIN cycles USING (dev, table_name)
