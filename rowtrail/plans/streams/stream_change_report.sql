SELECT table_name, count(*) FILTER (operation_type = 'I') AS n_insert,
       count(*) FILTER (operation_type = 'U') AS n_update, count(*) FILTER (operation_type = 'D') AS n_delete
FROM ${shop_names} LEFT JOIN ${shop_entries} USING (table_name)
GROUP BY table_name
