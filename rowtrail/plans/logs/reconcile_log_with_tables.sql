WITH newest AS (
    SELECT * FROM ${shop_entries}
    WHERE row_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY change_time DESC, audit_id DESC) = 1
), stored_rows AS ${shop_images}
SELECT table_name, row_id, 'never_logged' AS finding, NULL::BIGINT AS audit_id
FROM stored_rows ANTI JOIN newest USING (table_name, row_id)
UNION ALL
SELECT table_name, row_id, 'unlogged_delete', audit_id
FROM newest ANTI JOIN stored_rows USING (table_name, row_id)
WHERE operation_type != 'D'
UNION ALL
SELECT table_name, row_id, if(operation_type = 'D', 'unlogged_insert', 'image_differs'), audit_id
FROM newest JOIN stored_rows USING (table_name, row_id)
WHERE operation_type = 'D' OR operation_type = 'I' AND changed_data IS DISTINCT FROM image
