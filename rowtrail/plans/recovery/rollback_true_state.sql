WITH deciding AS (
    SELECT * FROM ${entries_by_layout}
    WHERE change_time > TIMESTAMP '2025-05-03 09:42:17' AND operation_type IN ('I', 'U', 'D')
      AND table_name IN ('CUSTOMERS', 'ORDERS', 'ORDER_ITEMS') AND row_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY change_time, audit_id) = 1
)
SELECT table_name, row_id, if(intact, 'log', 'damaged') AS origin, full_name, status_code, created_at,
       customer_id, order_date, comment_text, amount, order_id, product_name, qty
FROM deciding
WHERE operation_type != 'I'
UNION ALL BY NAME
SELECT *, 'table' AS origin FROM ${shop_rows} ANTI JOIN deciding USING (table_name, row_id)
