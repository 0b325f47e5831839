WITH flagged AS (
    SELECT *, coalesce(amount < 1500 AND customer_id IN (SELECT customer_id FROM shop_customers WHERE status_code = 10),
                       false) AS matched
    FROM shop_orders
)
SELECT * REPLACE (if(matched, round(amount::DECIMAL(30, 2) * 1.05, 2), amount)::DECIMAL(18, 2) AS amount) FROM flagged
