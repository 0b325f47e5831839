SELECT t.table_name, count(*) FILTER (operation_type = 'I') AS n_insert,
       count(*) FILTER (operation_type = 'U') AS n_update, count(*) FILTER (operation_type = 'D') AS n_delete
FROM ${shop_names} t
LEFT JOIN ${shop_entries} e ON e.table_name = t.table_name AND e.change_time >= TIMESTAMP '2025-05-03 09:46:30'
GROUP BY t.table_name
