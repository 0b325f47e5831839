-- Each foreign key whose target constraint exists.
SELECT DISTINCT k.*, t.table_name AS r_table_name, t.key_columns AS r_key_columns
FROM catalog_constraints k
JOIN catalog_constraints t ON t.owner = k.r_owner AND t.constraint_name = k.r_constraint_name
WHERE k.constraint_type = 'R'
