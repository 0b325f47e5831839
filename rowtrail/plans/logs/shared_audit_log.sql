SELECT row_number() OVER (
           ORDER BY list_position(['CUSTOMERS', 'ORDERS', 'ORDER_ITEMS'], table_name), row_id
       ) AS audit_id,
       table_name, row_id::VARCHAR AS pk_value, image AS changed_data, 'I' AS operation_type,
       TIMESTAMP '2025-06-01' AS change_time
FROM ${shop_images}
