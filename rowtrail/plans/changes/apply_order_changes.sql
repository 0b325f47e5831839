WITH RECURSIVE queue AS (
    SELECT *, coalesce(order_id::VARCHAR, 'new ' || request_id) AS lane,
           row_number() OVER (PARTITION BY lane ORDER BY requested_at, request_id) AS turn,
           coalesce('customer_id' IN gives AND customer_id IN (SELECT customer_id FROM shop_customers), false) AS known,
           order_id IN (SELECT order_id FROM shop_order_items) AS has_items
    FROM ${distinct_requests}
    WHERE table_name = 'ORDERS' AND query_type IN ('INSERT', 'UPDATE', 'DELETE')
), steps AS (
    SELECT lane, 0::BIGINT AS turn, '' AS outcome,
           if(o.order_id IS NULL, NULL, struct_pack(o.customer_id, o.order_date, o.comment_text, o.amount)) AS new_row,
           new_row AS old_row
    FROM queue q LEFT JOIN shop_orders o ON o.order_id = q.order_id
    WHERE q.turn = 1
    UNION ALL
    SELECT q.lane, q.turn,
           CASE WHEN query_type != 'INSERT' AND s.new_row IS NULL THEN 'not_found'
                WHEN query_type != 'DELETE' AND 'comment_text' IN gives AND length(comment_text) > 200 THEN 'too_long'
                WHEN (query_type = 'INSERT' OR query_type = 'UPDATE' AND 'customer_id' IN gives) AND NOT known
                    THEN 'no_customer'
                WHEN query_type = 'INSERT' AND s.new_row IS NOT NULL THEN 'duplicate_key'
                WHEN query_type = 'DELETE' AND has_items THEN 'has_items'
                ELSE 'applied' END AS verdict,
           CASE WHEN verdict != 'applied' THEN s.new_row WHEN query_type != 'DELETE' THEN {
               customer_id: if('customer_id' IN gives, q.customer_id, s.new_row.customer_id),
               order_date: CASE WHEN 'order_date' IN gives THEN q.order_date
                                WHEN query_type = 'INSERT' THEN requested_at ELSE s.new_row.order_date END,
               comment_text: if('comment_text' IN gives, q.comment_text, s.new_row.comment_text),
               amount: if('amount' IN gives, q.amount, s.new_row.amount)
           } END,
           s.new_row
    FROM steps s JOIN queue q ON q.lane = s.lane AND q.turn = s.turn + 1
), logged AS (
    SELECT request_id, requested_at, outcome, order_id, unnest(if(query_type = 'INSERT', new_row, old_row))
    FROM steps JOIN queue USING (lane, turn)
)
SELECT request_id, outcome,
       CASE WHEN order_id IS NOT NULL OR outcome != 'applied' THEN order_id
            ELSE (SELECT coalesce(max(order_id), 0)
                  FROM (SELECT order_id FROM shop_orders UNION ALL SELECT order_id FROM queue))
                 + count(*) FILTER (outcome = 'applied' AND order_id IS NULL) OVER (ORDER BY requested_at, request_id)
       END AS order_id,
       if(outcome = 'applied', ${order_image}, NULL) AS changed_data
FROM logged
