SELECT order_id,
       'INSERT INTO shop_orders (order_id, customer_id, order_date, comment_text, amount) VALUES ('
       || order_id || ', ' || customer_id
       || ', ' || coalesce('TIMESTAMP ''' || strftime(order_date, '%Y-%m-%d %H:%M:%S') || '''', 'NULL')
       || ', ' || coalesce('''' || replace(comment_text, '''', '''''') || '''', 'NULL')
       || ', ' || coalesce(${printed_amount}, 'NULL') || ');' AS statement
FROM shop_orders
