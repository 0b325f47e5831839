SELECT status_code, product_name, count(*) AS n_items, count(qty) AS n_qty, sum(qty)::BIGINT AS total_qty,
       avg(qty) AS avg_qty
FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_customers USING (customer_id)
WHERE amount > 1000
GROUP BY status_code, product_name
