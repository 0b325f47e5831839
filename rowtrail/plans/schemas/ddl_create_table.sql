WITH wanted AS (
    SELECT pair_id, object_name AS table_name FROM ${paired_objects} WHERE object_type = 'TABLE' AND NOT in_prod
)
SELECT * FROM ${table_statements}
