SELECT *, NULL::BIGINT AS request_id FROM shop_order_items
UNION ALL
SELECT order_item_id, if('order_id' IN gives, order_id, NULL), if('product_name' IN gives, product_name, NULL),
       if('qty' IN gives, qty, NULL), if('created_at' IN gives, created_at, date_trunc('second', requested_at)),
       request_id
FROM ${distinct_requests}
WHERE table_name = 'ORDER_ITEMS' AND query_type = 'INSERT'
