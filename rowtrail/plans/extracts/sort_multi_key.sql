SELECT order_id, row_number() OVER (ORDER BY amount DESC NULLS FIRST, order_date NULLS LAST, order_id DESC) AS position,
       amount, order_date
FROM shop_orders
