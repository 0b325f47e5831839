WITH entries AS (SELECT *, change_time > TIMESTAMP '2025-05-01' AS recent FROM ${audit_entries})
SELECT audit_id, table_name, pk_value, changed_data, operation_type, change_time
FROM entries
QUALIFY recent OR row_id IS NOT NULL AND operation_type != 'D'
    AND row_number() OVER (PARTITION BY recent, table_name, row_id ORDER BY change_time DESC, audit_id DESC) = 1
