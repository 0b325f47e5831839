WITH layouts (table_name, value_columns) AS (
    VALUES ('STUDENTS', ['name', 'group_id']), ('GROUPS', ['name']),
           ('CUSTOMERS', ['full_name', 'status_code', 'created_at']),
           ('ORDERS', ['customer_id', 'order_date', 'comment_text', 'amount']),
           ('ORDER_ITEMS', ['order_id', 'product_name', 'qty', 'created_at'])
)
SELECT request_id, table_name, query_type,
       CASE WHEN query_type IS NULL OR query_type NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'unsupported_type'
            WHEN value_columns IS NULL THEN 'unknown_table'
            WHEN query_type != 'INSERT' AND row_id IS NULL THEN 'missing_key'
            WHEN query_type != 'DELETE' AND coalesce(len(set_columns), 0) = 0 THEN 'nothing_given'
            WHEN query_type != 'DELETE' AND (len(gives) < len(set_columns) OR NOT list_has_all(value_columns, gives))
                THEN 'unknown_column'
            ELSE 'ok' END AS verdict,
       n_deliveries
FROM ${keyed_requests}
LEFT JOIN layouts USING (table_name)
JOIN (SELECT request_id, count(*) AS n_deliveries FROM change_requests GROUP BY request_id) USING (request_id)
