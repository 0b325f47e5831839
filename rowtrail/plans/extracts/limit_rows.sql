SELECT (row_number() OVER (ORDER BY change_time DESC, audit_id DESC))::INTEGER AS position,
       audit_id, table_name, pk_value, change_time
FROM ${audit_entries}
WHERE operation_type = 'D'
QUALIFY position <= 100
