WITH stored_keys AS (
    SELECT table_name, row_id FROM ${shop_rows}
    UNION ALL SELECT 'STUDENTS', id FROM students
    UNION ALL SELECT 'GROUPS', id FROM student_groups
), kinds AS (
    SELECT table_name, unnest(['UPDATE', 'DELETE']) AS query_type
    FROM (SELECT unnest(['STUDENTS', 'GROUPS', 'CUSTOMERS', 'ORDERS', 'ORDER_ITEMS']) AS table_name)
)
SELECT k.table_name, k.query_type, count(r.request_id) AS n_requests,
       count(r.request_id) - count(s.row_id) AS n_not_found, count(DISTINCT s.row_id) AS n_rows
FROM kinds k
LEFT JOIN ${keyed_requests} r ON r.table_name = k.table_name AND r.query_type = k.query_type
LEFT JOIN stored_keys s ON s.table_name = r.table_name AND s.row_id = r.row_id
GROUP BY k.table_name, k.query_type
