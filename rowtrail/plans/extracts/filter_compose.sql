SELECT * FROM shop_order_items WHERE coalesce(qty, 0) <= 0 AND product_name IS NOT NULL
