WITH keys AS (
    SELECT owner, table_name, constraint_type, constraint_name, to_json([key_columns]) AS definition
    FROM catalog_constraints
    WHERE constraint_type IN ('P', 'U')
    UNION ALL
    SELECT owner, table_name, constraint_type, constraint_name,
           to_json([key_columns, [nullif(r_owner, owner), r_table_name], r_key_columns])
    FROM ${resolved_keys}
), sides AS (
    SELECT pair_id, object_name AS table_name,
           unnest([dev, prod]) AS owner, unnest([prod, dev]) AS opposite, unnest(['prod', 'dev']) AS missing_in
    FROM ${paired_objects}
    WHERE object_type = 'TABLE' AND in_dev AND in_prod
)
SELECT pair_id, table_name, constraint_type, max(constraint_name) AS constraint_name, missing_in
FROM sides JOIN keys USING (owner, table_name)
WHERE (opposite, table_name, constraint_type, definition)
      NOT IN (SELECT owner, table_name, constraint_type, definition FROM keys)
GROUP BY pair_id, table_name, constraint_type, definition, missing_in
