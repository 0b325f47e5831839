SELECT * FROM shop_order_items WHERE order_id IN (SELECT order_id FROM shop_orders)
