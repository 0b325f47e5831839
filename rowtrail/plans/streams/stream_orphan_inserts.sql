WITH inserts AS (FROM ${audit_entries} WHERE operation_type = 'I'),
items AS (
    SELECT audit_id, pk_value, TRY_CAST(regexp_extract(changed_data, '^order_id=(-?[0-9]+),', 1) AS BIGINT) AS order_id,
           change_time
    FROM inserts
    WHERE table_name = 'ORDER_ITEMS'
)
FROM items WHERE order_id IS NOT NULL AND NOT EXISTS (FROM inserts WHERE table_name = 'ORDERS' AND row_id = order_id)
