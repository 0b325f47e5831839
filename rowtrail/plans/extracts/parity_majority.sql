WITH counts AS (
    SELECT 'status_code' AS column_name, count(*) FILTER (status_code % 2 = 0) AS n_even, count(status_code) AS n_values
    FROM shop_customers
    UNION ALL SELECT 'amount', count(*) FILTER (amount % 2 = 0), count(amount) FROM shop_orders
    UNION ALL SELECT 'qty', count(*) FILTER (qty % 2 = 0), count(qty) FROM shop_order_items
)
SELECT column_name, n_even, n_values - n_even AS n_odd,
       CASE sign(2 * n_even - n_values) WHEN 1 THEN 'TRUE' WHEN -1 THEN 'FALSE' ELSE 'EQUAL' END AS verdict
FROM counts
