SELECT owner, table_name, string_agg(column_name, ',' ORDER BY column_id, column_name) AS column_list
FROM (SELECT DISTINCT * FROM catalog_columns WHERE column_id IS NOT NULL)
GROUP BY owner, table_name
