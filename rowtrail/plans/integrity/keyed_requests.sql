-- The distinct requests with the key that applies to their table.
SELECT *,
       CASE table_name WHEN 'STUDENTS' THEN student_id WHEN 'GROUPS' THEN group_id WHEN 'CUSTOMERS' THEN customer_id
                       WHEN 'ORDERS' THEN order_id WHEN 'ORDER_ITEMS' THEN order_item_id END AS row_id
FROM ${distinct_requests}
