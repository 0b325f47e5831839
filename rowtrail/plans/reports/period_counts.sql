-- The counts of each shop table for each row of the relation periods.
SELECT report_id::BIGINT AS report_id, p.table_name, period_start, period_end,
       count(*) FILTER (operation_type = 'I') AS n_insert, count(*) FILTER (operation_type = 'U') AS n_update,
       count(*) FILTER (operation_type = 'D') AS n_delete
FROM (SELECT *, unnest(['CUSTOMERS', 'ORDERS', 'ORDER_ITEMS']) AS table_name FROM periods) p
LEFT JOIN ${shop_entries} e ON e.table_name = p.table_name AND change_time >= period_start AND change_time < period_end
GROUP BY ALL
