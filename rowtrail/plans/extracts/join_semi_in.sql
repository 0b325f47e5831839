SELECT customer_id, full_name, status_code
FROM shop_customers
WHERE customer_id IN (SELECT customer_id FROM shop_orders WHERE amount > 1000 AND amount < 1800)
