SELECT * FROM shop_order_items i
WHERE NOT EXISTS (
    FROM change_requests r
    WHERE upper(r.table_name) = 'ORDER_ITEMS' AND upper(r.query_type) = 'DELETE' AND r.order_item_id = i.order_item_id
)
