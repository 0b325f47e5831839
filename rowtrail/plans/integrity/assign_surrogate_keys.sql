WITH inserts AS (
    SELECT * FROM ${keyed_requests} WHERE query_type = 'INSERT' AND table_name IN ('CUSTOMERS', 'ORDERS', 'ORDER_ITEMS')
), largest AS (
    SELECT table_name, coalesce(max(row_id), 0) AS last_key
    FROM (SELECT table_name, row_id FROM ${shop_rows} UNION ALL SELECT table_name, row_id FROM inserts)
    GROUP BY table_name
)
SELECT request_id, table_name,
       coalesce(i.row_id, last_key + row_number() OVER (
           PARTITION BY table_name, i.row_id IS NULL ORDER BY requested_at, request_id)) AS row_id,
       i.row_id IS NULL AS generated
FROM inserts i JOIN largest USING (table_name)
