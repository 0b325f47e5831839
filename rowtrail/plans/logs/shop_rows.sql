-- The rows of the three shop tables in one relation.
SELECT 'CUSTOMERS' AS table_name, customer_id AS row_id, full_name, status_code, created_at FROM shop_customers
UNION ALL BY NAME
SELECT 'ORDERS' AS table_name, order_id AS row_id, customer_id, order_date, comment_text, amount FROM shop_orders
UNION ALL BY NAME
SELECT 'ORDER_ITEMS' AS table_name, order_item_id AS row_id, order_id, product_name, qty, created_at
FROM shop_order_items
