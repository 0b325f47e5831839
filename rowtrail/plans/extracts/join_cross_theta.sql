SELECT restore_day, count(order_id) AS n_orders, sum(amount) AS total_amount
FROM (SELECT DISTINCT change_time::DATE AS restore_day FROM audit_log)
LEFT JOIN shop_orders ON order_date >= restore_day
GROUP BY restore_day
