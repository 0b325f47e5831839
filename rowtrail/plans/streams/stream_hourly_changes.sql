SELECT table_name, date_trunc('hour', change_time) AS hour_start, count(*) FILTER (operation_type = 'I') AS n_insert,
       count(*) FILTER (operation_type = 'U') AS n_update, count(*) FILTER (operation_type = 'D') AS n_delete
FROM ${shop_entries}
GROUP BY ALL
