WITH candidates AS (
    SELECT table_name, row_id, full_name, customer_id, comment_text, order_id, product_name FROM ${shop_rows}
    UNION ALL
    SELECT table_name, row_id,
           if('full_name' IN gives, full_name, NULL), if('customer_id' IN gives, customer_id, NULL),
           if('comment_text' IN gives, comment_text, NULL), if('order_id' IN gives, order_id, NULL),
           if('product_name' IN gives, product_name, NULL)
    FROM ${keyed_requests}
    WHERE query_type = 'INSERT' AND table_name IN ('CUSTOMERS', 'ORDERS', 'ORDER_ITEMS')
)
SELECT table_name, 'primary_key' AS rule, row_id::VARCHAR AS key_value, count(*) AS n_rows
FROM candidates WHERE row_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT table_name, 'not_null', row_id::VARCHAR, count(*)
FROM candidates
WHERE CASE table_name WHEN 'CUSTOMERS' THEN full_name IS NULL WHEN 'ORDERS' THEN customer_id IS NULL
                      ELSE order_id IS NULL END
GROUP BY ALL
UNION ALL
SELECT table_name, 'max_length', row_id::VARCHAR, count(*)
FROM candidates
WHERE CASE table_name WHEN 'CUSTOMERS' THEN length(full_name) > 100 WHEN 'ORDERS' THEN length(comment_text) > 200
                      ELSE length(product_name) > 100 END
GROUP BY ALL
UNION ALL
SELECT table_name, 'composite_key', order_id || '|' || product_name, count(*)
FROM candidates
WHERE table_name = 'ORDER_ITEMS' AND order_id IS NOT NULL AND product_name IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
