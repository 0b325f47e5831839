-- Audit entries with their fields read from an image that has its table's whole layout.
WITH images AS (
    SELECT *,
           regexp_extract(if(table_name = 'CUSTOMERS', changed_data, NULL),
               '(?s)^(full_name=(.*), status_code=([^,]*), created_at=([^,]*))$',
               ['whole', 'full_name', 'status_code', 'created_at']) AS c,
           regexp_extract(if(table_name = 'ORDERS', changed_data, NULL),
               '(?s)^(customer_id=([^,]*), order_date=([^,]*), comment_text=(.*), amount=([^,]*))$',
               ['whole', 'customer_id', 'order_date', 'comment_text', 'amount']) AS o,
           regexp_extract(if(table_name = 'ORDER_ITEMS', changed_data, NULL),
               '(?s)^(order_id=([^,]*), product_name=(.*), qty=([^,]*), created_at=([^,]*))$',
               ['whole', 'order_id', 'product_name', 'qty', 'created_at']) AS i
    FROM ${audit_entries}
), texts AS (
    SELECT * EXCLUDE (c, o, i), concat(c.whole, o.whole, i.whole) != '' AS intact,
           c.full_name, c.status_code, coalesce(c.created_at, i.created_at) AS created_at,
           o.customer_id, o.order_date, o.comment_text, o.amount, i.order_id, i.product_name, i.qty
    FROM images
)
SELECT * FROM ${typed_fields}
