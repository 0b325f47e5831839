WITH entries AS (
    SELECT * FROM ${shop_entries}
    WHERE table_name = 'CUSTOMERS'
    QUALIFY row_number() OVER (PARTITION BY pk_value, change_time ORDER BY audit_id) = 1
), matched AS (
    SELECT o.order_id, o.customer_id, c.status_code AS stored_code,
           string_split(e.changed_data, ', status_code=') AS pieces,
           CASE WHEN o.order_date IS NULL THEN 'none'
                WHEN e.operation_type IN ('U', 'D') THEN 'log'
                WHEN e.audit_id IS NULL AND c.customer_id IS NOT NULL THEN 'table'
                ELSE 'none' END AS origin
    FROM shop_orders o
    ASOF LEFT JOIN entries e ON e.pk_value = o.customer_id::VARCHAR AND o.order_date < e.change_time
    LEFT JOIN shop_customers c ON c.customer_id = o.customer_id
)
SELECT order_id, customer_id,
       CASE WHEN origin = 'table' THEN stored_code
            WHEN origin = 'log' AND len(pieces) > 1
                THEN TRY_CAST(regexp_extract(split_part(pieces[-1], ',', 1), '^-?[0-9]+$') AS BIGINT)
       END AS status_code,
       origin
FROM matched
