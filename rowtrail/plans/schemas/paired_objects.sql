-- Each pair's tables and procedures, with the sides that have them and each side's sorted typed columns.
WITH structures AS (
    SELECT owner, table_name, list_sort(list(DISTINCT {column_name: column_name, data_type: data_type})) AS typed
    FROM catalog_columns
    GROUP BY owner, table_name
), sides AS (
    SELECT pair_id, dev, prod, object_type, object_name,
           bool_or(owner = dev) AS in_dev, bool_or(owner = prod) AS in_prod
    FROM (SELECT *, unnest([dev, prod]) AS owner FROM ${known_pairs}) JOIN catalog_objects USING (owner)
    WHERE object_type IN ('TABLE', 'PROCEDURE')
    GROUP BY ALL
)
SELECT sides.*, d.typed AS dev_typed, p.typed AS prod_typed,
       CASE WHEN NOT in_prod THEN 'missing' WHEN NOT in_dev THEN 'obsolete'
            WHEN object_type = 'TABLE' AND d.typed IS NOT NULL AND d.typed IS DISTINCT FROM p.typed THEN 'changed'
       END AS reason
FROM sides
LEFT JOIN structures d ON d.owner = dev AND d.table_name = object_name
LEFT JOIN structures p ON p.owner = prod AND p.table_name = object_name
