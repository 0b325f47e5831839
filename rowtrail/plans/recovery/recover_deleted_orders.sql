SELECT row_id AS order_id, customer_id, order_date, comment_text, amount, change_time AS deleted_at,
       coalesce(customer_id IN (SELECT customer_id FROM shop_customers), false) AS restorable
FROM ${entries_by_layout}
WHERE table_name = 'ORDERS' AND row_id IS NOT NULL AND row_id NOT IN (SELECT order_id FROM shop_orders)
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY change_time DESC, audit_id DESC) = 1 AND operation_type = 'D'
