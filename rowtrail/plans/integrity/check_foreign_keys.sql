SELECT child_table, parent_id, count(*) AS n_children, min(child_id) AS first_child_id
FROM (
    SELECT 'ORDERS' AS child_table, customer_id AS parent_id, order_id AS child_id
    FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL
    SELECT 'ORDER_ITEMS', order_id, order_item_id FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL
    SELECT 'STUDENTS', s.group_id, s.id FROM students s ANTI JOIN student_groups g ON g.id = s.group_id
)
WHERE parent_id IS NOT NULL
GROUP BY child_table, parent_id
