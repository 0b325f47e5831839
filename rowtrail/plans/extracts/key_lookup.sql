SELECT k.order_id, o.order_id IS NOT NULL AS found, customer_id, order_date, comment_text, amount
FROM (SELECT DISTINCT order_id FROM change_requests WHERE order_id IS NOT NULL) k
LEFT JOIN shop_orders o ON o.order_id = k.order_id
