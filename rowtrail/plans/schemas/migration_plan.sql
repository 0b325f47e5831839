WITH wanted AS ${dependency_order},
statements AS (
    SELECT pair_id, 1 AS part, position, 'CREATE' AS action, 'TABLE' AS object_type, table_name AS object_name, reason,
           state = 'cyclic' AS in_cycle, ddl
    FROM wanted
    JOIN ${dependency_closure} USING (pair_id, table_name)
    JOIN ${table_statements} USING (pair_id, table_name)
    UNION ALL
    SELECT pair_id, 2, 0, 'CREATE', 'PROCEDURE', object_name, 'missing', false, ddl FROM ${ddl_procedure_source}
    UNION ALL
    SELECT pair_id, 3, position, 'DROP', object_type, object_name, 'obsolete', false, ddl FROM ${ddl_drop_objects}
)
SELECT pair_id, row_number() OVER (PARTITION BY pair_id ORDER BY part, position, object_name) AS step,
       action, object_type, object_name, reason, in_cycle, ddl
FROM statements
