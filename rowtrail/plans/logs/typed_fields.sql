-- The relation texts, with each shop column converted from text to its type.
SELECT * REPLACE (
    nullif(full_name, '') AS full_name,
    nullif(comment_text, '') AS comment_text,
    nullif(product_name, '') AS product_name,
    TRY_CAST(regexp_extract(status_code, '^-?[0-9]+$') AS BIGINT) AS status_code,
    TRY_CAST(regexp_extract(customer_id, '^-?[0-9]+$') AS BIGINT) AS customer_id,
    TRY_CAST(regexp_extract(order_id, '^-?[0-9]+$') AS BIGINT) AS order_id,
    TRY_CAST(regexp_extract(qty, '^-?[0-9]+$') AS BIGINT) AS qty,
    TRY_CAST(regexp_extract(amount, '^-?[0-9]*\.?[0-9]+$') AS DECIMAL(18, 2)) AS amount,
    try_strptime(regexp_extract(created_at, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S') AS created_at,
    try_strptime(regexp_extract(order_date, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S') AS order_date)
FROM texts
