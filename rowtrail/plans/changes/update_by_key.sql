WITH updates AS (
    SELECT order_item_id, count(*) AS n_updates,
           list(order_id ORDER BY requested_at, request_id) FILTER ('order_id' IN gives) AS order_ids,
           list(product_name ORDER BY requested_at, request_id) FILTER ('product_name' IN gives) AS names,
           list(qty ORDER BY requested_at, request_id) FILTER ('qty' IN gives) AS quantities,
           list(created_at ORDER BY requested_at, request_id) FILTER ('created_at' IN gives) AS times
    FROM ${distinct_requests}
    WHERE table_name = 'ORDER_ITEMS' AND query_type = 'UPDATE'
    GROUP BY order_item_id
)
SELECT order_item_id,
       list_prepend(order_id, order_ids)[-1] AS order_id, list_prepend(product_name, names)[-1] AS product_name,
       list_prepend(qty, quantities)[-1] AS qty, list_prepend(created_at, times)[-1] AS created_at,
       coalesce(n_updates, 0) AS n_updates
FROM shop_order_items LEFT JOIN updates USING (order_item_id)
