SELECT * FROM audit_log QUALIFY row_number() OVER (PARTITION BY audit_id) = 1
