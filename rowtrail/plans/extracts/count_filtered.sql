SELECT count(*) AS n_rows, count(*) FILTER (pk_value IS NOT NULL) AS n_with_key,
       count(*) FILTER (changed_data IS NOT NULL) AS n_with_image,
       count(*) FILTER (operation_type NOT IN ('I', 'U', 'D')) AS n_other_operation
FROM audit_log
