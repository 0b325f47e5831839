WITH c AS (
    SELECT customer_id AS row_id, if(length(full_name) > 100, 'too_long', 'loaded') AS outcome FROM shop_customers
), o AS (
    SELECT order_id AS row_id,
           CASE WHEN length(comment_text) > 200 THEN 'too_long'
                WHEN customer_id IN (SELECT row_id FROM c WHERE outcome = 'loaded') THEN 'loaded'
                ELSE 'no_parent' END AS outcome
    FROM shop_orders
), i AS (
    SELECT order_item_id AS row_id,
           CASE WHEN length(product_name) > 100 THEN 'too_long'
                WHEN order_id IN (SELECT row_id FROM o WHERE outcome = 'loaded') THEN 'loaded'
                ELSE 'no_parent' END AS outcome
    FROM shop_order_items
)
SELECT 'CUSTOMERS' AS table_name, * FROM c
UNION ALL SELECT 'ORDERS', * FROM o
UNION ALL SELECT 'ORDER_ITEMS', * FROM i
