SELECT * FROM shop_orders
WHERE customer_id NOT BETWEEN 1 AND 5 AND (order_date IS NULL OR amount IS NULL OR amount <= 0 OR amount >= 1000000)
