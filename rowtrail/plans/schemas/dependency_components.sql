WITH RECURSIVE
tables AS (SELECT DISTINCT owner, object_name AS table_name FROM catalog_objects WHERE object_type = 'TABLE'),
edges AS (
    FROM ${fk_dependency_edges} WHERE (owner, table_name) IN (FROM tables) AND (owner, depends_on) IN (FROM tables)
), links AS (
    SELECT owner, table_name AS here, depends_on AS there FROM edges
    UNION SELECT owner, depends_on, table_name FROM edges
), labels (owner, table_name, component) USING KEY (owner, table_name) AS (
    SELECT owner, table_name, table_name FROM tables
    UNION ALL
    SELECT k.owner, k.table_name, min(l.component)
    FROM labels l
    JOIN links ON links.owner = l.owner AND here = l.table_name
    JOIN recurring.labels k ON k.owner = l.owner AND k.table_name = there AND l.component < k.component
    GROUP BY k.owner, k.table_name
)
SELECT *, count(*) OVER (PARTITION BY owner, component) AS n_tables FROM labels
