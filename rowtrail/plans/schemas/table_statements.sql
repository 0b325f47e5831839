-- CREATE TABLE for each pair_id and table_name of the relation wanted.
WITH tables AS (SELECT pair_id, dev AS owner, prod, table_name FROM wanted JOIN ${known_pairs} USING (pair_id)),
items AS (
    SELECT pair_id, table_name, 1 AS part, column_id, column_name AS name,
           concat('"', column_name, '" ', data_type,
                  if(data_type IN ('VARCHAR2', 'CHAR'), '(' || data_length || ')', ''),
                  if(data_type = 'NUMBER', '(' || data_precision || ',' || coalesce(data_scale, 0) || ')', ''),
                  if(nullable = 'N', ' NOT NULL', '')) AS item
    FROM tables JOIN catalog_columns USING (owner, table_name)
    UNION
    SELECT pair_id, table_name, 2, NULL, constraint_name,
           concat('CONSTRAINT "', constraint_name, '" PRIMARY KEY (',
                  array_to_string([concat('"', c, '"') FOR c IN key_columns], ','), ')')
    FROM tables JOIN catalog_constraints USING (owner, table_name)
    WHERE constraint_type = 'P'
    UNION
    SELECT pair_id, table_name, 2, NULL, constraint_name,
           concat('CONSTRAINT "', constraint_name, '" FOREIGN KEY (',
                  array_to_string([concat('"', c, '"') FOR c IN key_columns], ','),
                  ') REFERENCES "', if(r_owner = owner, prod, r_owner), '"."', r_table_name, '" (',
                  array_to_string([concat('"', c, '"') FOR c IN r_key_columns], ','), ')')
    FROM tables JOIN ${resolved_keys} USING (owner, table_name)
)
SELECT pair_id, table_name,
       concat('CREATE TABLE "', prod, '"."', table_name, '" (',
              string_agg(chr(10) || '    ' || item, ',' ORDER BY part, column_id NULLS LAST, name),
              chr(10), ');') AS ddl
FROM tables LEFT JOIN items USING (pair_id, table_name)
GROUP BY pair_id, prod, table_name
