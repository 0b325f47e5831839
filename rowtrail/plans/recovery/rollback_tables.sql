WITH rebuilt AS (
    SELECT * FROM ${entries_by_field_name}
    WHERE change_time <= TIMESTAMP '2025-05-03 09:42:17'
      AND table_name IN ('CUSTOMERS', 'ORDERS', 'ORDER_ITEMS') AND row_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY change_time DESC, audit_id DESC) = 1
        AND operation_type != 'D'
)
SELECT table_name, row_id, full_name, status_code, created_at, customer_id, order_date, comment_text, amount,
       order_id, product_name, qty,
       customer_id IS NOT NULL AND customer_id NOT IN (SELECT row_id FROM rebuilt WHERE table_name = 'CUSTOMERS')
       OR order_id IS NOT NULL AND order_id NOT IN (SELECT row_id FROM rebuilt WHERE table_name = 'ORDERS') AS orphan
FROM rebuilt
