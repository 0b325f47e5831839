WITH typed AS (
    SELECT DISTINCT *, coalesce(nullable = 'N', false) AS required,
           coalesce(data_precision - coalesce(data_scale, 0), 999) AS whole_digits,
           coalesce(data_scale, if(data_precision IS NULL, 999, 0)) AS decimals,
           nullif(data_type, '') || coalesce('(' || CASE
               WHEN data_type IN ('VARCHAR2', 'VARCHAR', 'CHAR', 'RAW', 'UROWID') THEN data_length::VARCHAR
               WHEN data_type IN ('NVARCHAR2', 'NCHAR') THEN ((data_length + 1) // 2)::VARCHAR
               WHEN data_type = 'FLOAT' THEN data_precision::VARCHAR
               WHEN data_type = 'NUMBER' THEN coalesce(data_precision || ',' || coalesce(data_scale, 0), '*,' || data_scale)
           END || ')', '') AS full_type
    FROM catalog_columns
), changes AS (
    SELECT pair_id, x.table_name, x.column_name, 'ALTER TABLE "' || prod || '"."' || x.table_name || '" ' AS head,
           '"' || x.column_name || '"' AS quoted, d.required AND p.required IS NOT TRUE AS tightens,
           concat(if(d.full_type = p.full_type, '', ' ' || d.full_type), if(p.required > d.required, ' NULL', '')) AS edits,
           CASE difference WHEN 'only_in_prod' THEN 'DROP COLUMN ' || quoted
                           WHEN 'only_in_dev' THEN 'ADD (' || quoted || ' ' || d.full_type || ')'
                           ELSE 'MODIFY (' || quoted || nullif(edits, '') || ')' END AS action,
           CASE WHEN difference IN ('only_in_dev', 'type') AND d.full_type IS NULL THEN 'known_type'
                WHEN difference = 'type' THEN 'conversion'
                WHEN d.full_type != p.full_type AND (d.data_length < p.data_length OR d.whole_digits < p.whole_digits
                                                     OR d.decimals < p.decimals) THEN 'fitting_values'
                WHEN tightens THEN 'backfill' END AS needs
    FROM ${schema_column_diff} x
    JOIN ${known_pairs} USING (pair_id)
    LEFT JOIN typed d ON d.owner = dev AND d.table_name = x.table_name AND d.column_name = x.column_name
    LEFT JOIN typed p ON p.owner = prod AND p.table_name = x.table_name AND p.column_name = x.column_name
)
SELECT pair_id, table_name, column_name, head || action || ';' AS ddl, needs,
       if(tightens, head || 'MODIFY (' || quoted || ' NOT NULL);', NULL) AS after_backfill
FROM changes
WHERE action IS NOT NULL OR needs IS NOT NULL
