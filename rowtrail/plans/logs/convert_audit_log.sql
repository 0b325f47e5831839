SELECT audit_id, table_name, row_id, operation_type, change_time,
       if(operation_type = 'I', NULL, changed_data) AS before_image,
       CASE WHEN operation_type = 'I' THEN changed_data
            WHEN operation_type = 'D' THEN NULL
            WHEN lead(operation_type) OVER history IS NULL THEN image
            WHEN lead(operation_type) OVER history != 'I' THEN lead(changed_data) OVER history
       END AS after_image
FROM ${shop_entries}
LEFT JOIN ${shop_images} USING (table_name, row_id)
WHERE row_id IS NOT NULL
WINDOW history AS (PARTITION BY table_name, row_id ORDER BY change_time, audit_id)
