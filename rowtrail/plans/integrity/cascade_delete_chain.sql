WITH RECURSIVE stored_rows AS (
    SELECT table_name, row_id, coalesce(customer_id, order_id) AS parent_id,
           CASE table_name WHEN 'ORDERS' THEN 'CUSTOMERS' WHEN 'ORDER_ITEMS' THEN 'ORDERS' END AS parent_table
    FROM ${shop_rows}
), deleted AS (
    SELECT table_name, row_id, parent_id, true AS requested
    FROM stored_rows SEMI JOIN (FROM ${keyed_requests} WHERE query_type = 'DELETE') USING (table_name, row_id)
    UNION
    SELECT s.table_name, s.row_id, s.parent_id, false
    FROM stored_rows s JOIN deleted d ON d.table_name = s.parent_table AND d.row_id = s.parent_id
)
SELECT table_name, row_id, parent_id, if(bool_or(requested), 'requested', 'cascade') AS cause
FROM deleted
GROUP BY table_name, row_id, parent_id
