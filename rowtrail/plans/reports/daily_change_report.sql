WITH entries AS (SELECT *, change_time::DATE AS day FROM ${shop_entries}),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM entries),
counts AS (
    SELECT table_name, day, count(*) FILTER (operation_type = 'I') AS n_insert,
           count(*) FILTER (operation_type = 'U') AS n_update, count(*) FILTER (operation_type = 'D') AS n_delete
    FROM (SELECT unnest(['CUSTOMERS', 'ORDERS', 'ORDER_ITEMS']) AS table_name, day FROM days)
    LEFT JOIN entries USING (table_name, day)
    GROUP BY table_name, day
)
SELECT *, (sum(n_insert - n_delete) OVER (PARTITION BY table_name ORDER BY day))::BIGINT AS net_rows FROM counts
