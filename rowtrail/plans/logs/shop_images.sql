-- The text image of every stored shop row.
SELECT table_name, row_id,
       CASE table_name
           WHEN 'CUSTOMERS' THEN concat('full_name=', full_name, ', status_code=', status_code,
                                        ', created_at=', strftime(created_at, '%Y-%m-%d %H:%M:%S'))
           WHEN 'ORDERS' THEN ${order_image}
           ELSE concat('order_id=', order_id, ', product_name=', product_name, ', qty=', qty,
                       ', created_at=', strftime(created_at, '%Y-%m-%d %H:%M:%S'))
       END AS image
FROM ${shop_rows}
