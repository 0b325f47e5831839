SELECT order_id, comment_text, full_name AS customer_name, amount
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE amount > 1000 OR amount IS NULL
