FROM shop_orders
EXCEPT
FROM shop_orders WHERE amount < 1000 AND customer_id IN (SELECT customer_id FROM shop_customers WHERE status_code = 20)
