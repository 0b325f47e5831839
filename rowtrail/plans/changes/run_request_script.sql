WITH repriced AS (
    SELECT customer_id, full_name,
           if(amount < 1500 AND status_code = 10, round(amount::DECIMAL(30, 2) * 1.05, 2), amount) AS amount
    FROM (SELECT customer_id, amount FROM shop_orders UNION ALL VALUES (1, 1300))
    JOIN shop_customers USING (customer_id)
)
SELECT customer_id, full_name, count(*) AS n_orders, sum(amount) AS total_amount, avg(amount)::DOUBLE AS avg_amount
FROM repriced
WHERE amount > 1000
GROUP BY customer_id, full_name
