SELECT order_item_id, coalesce(['return', 'void', 'sale'][sign(qty) + 2], 'unknown') AS kind,
       if(trim(product_name, ' ') != '', trim(product_name, ' '), '(unnamed)') AS product, coalesce(qty, 0) AS qty
FROM shop_order_items
