WITH alice AS (SELECT greatest(2000000000000, max(customer_id) + 1) AS id FROM shop_customers),
repriced AS (FROM ${update_where}),
small AS (
    FROM repriced
    WHERE amount < 1000 AND customer_id != 1 AND customer_id IN (SELECT customer_id FROM shop_customers WHERE status_code = 20)
), items AS (SELECT *, order_id IN (SELECT order_id FROM small) AS goes FROM shop_order_items),
unchanged(step, table_name, row_id, operation_type) AS (
    SELECT 2, 'ORDERS', order_id, 'U' FROM repriced WHERE matched
    UNION ALL SELECT 4, 'CUSTOMERS', 1, 'D'
    UNION ALL SELECT 6, 'ORDER_ITEMS', order_item_id, 'D' FROM items WHERE goes
    UNION ALL SELECT if(EXISTS (FROM items WHERE goes), 7, 5), 'ORDERS', order_id, 'D' FROM small
    UNION ALL SELECT 8, 'ORDER_ITEMS', order_item_id, 'U' FROM items
    WHERE NOT goes AND qty > 1 AND (SELECT count(*) FROM items WHERE NOT goes AND (qty > 1 OR order_item_id = 1)) = 1
), entries AS (
    SELECT step, table_name, row_id, operation_type, image FROM unchanged JOIN ${shop_images} USING (table_name, row_id)
    UNION ALL SELECT 1, 'CUSTOMERS', id, 'I', 'full_name=Alice, status_code=1, created_at=2025-06-01 00:00:00' FROM alice
    UNION ALL SELECT 3, 'ORDERS', order_id, 'U', ${order_image} FROM repriced WHERE customer_id = 1
)
SELECT (SELECT coalesce(max(audit_id), 0) FROM audit_log) + row_number() OVER (ORDER BY step, row_id) AS audit_id,
       step, table_name, row_id::VARCHAR AS pk_value, image AS changed_data, operation_type,
       TIMESTAMP '2025-06-01' AS change_time
FROM entries
