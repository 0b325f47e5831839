-- Audit entries with each field read from its first mention up to the next comma.
WITH images AS (
    SELECT *,
           if(table_name = 'CUSTOMERS', ', ' || changed_data, NULL) AS c,
           if(table_name = 'ORDERS', ', ' || changed_data, NULL) AS o,
           if(table_name = 'ORDER_ITEMS', ', ' || changed_data, NULL) AS i
    FROM ${audit_entries}
), texts AS (
    SELECT * EXCLUDE (c, o, i),
           regexp_extract(c, ', full_name=([^,]*)', 1) AS full_name,
           regexp_extract(c, ', status_code=([^,]*)', 1) AS status_code,
           regexp_extract(coalesce(c, i), ', created_at=([^,]*)', 1) AS created_at,
           regexp_extract(o, ', customer_id=([^,]*)', 1) AS customer_id,
           regexp_extract(o, ', order_date=([^,]*)', 1) AS order_date,
           regexp_extract(o, ', comment_text=([^,]*)', 1) AS comment_text,
           regexp_extract(o, ', amount=([^,]*)', 1) AS amount,
           regexp_extract(i, ', order_id=([^,]*)', 1) AS order_id,
           regexp_extract(i, ', product_name=([^,]*)', 1) AS product_name,
           regexp_extract(i, ', qty=([^,]*)', 1) AS qty
    FROM images
)
SELECT * FROM ${typed_fields}
