SELECT audit_id, operation_type, change_time, row_id AS order_id, customer_id, order_date, comment_text, amount
FROM ${entries_by_field_name}
WHERE table_name = 'ORDERS'
