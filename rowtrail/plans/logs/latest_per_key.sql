SELECT table_name, pk_value, audit_id, changed_data, operation_type, change_time,
       count(*) OVER (PARTITION BY table_name, pk_value) AS n_entries
FROM ${audit_entries}
WHERE pk_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, pk_value ORDER BY change_time DESC, audit_id DESC) = 1
