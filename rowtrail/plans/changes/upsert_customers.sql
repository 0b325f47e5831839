WITH RECURSIVE queue AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY requested_at, request_id) AS turn
    FROM ${distinct_requests}
    WHERE table_name = 'CUSTOMERS' AND query_type IN ('INSERT', 'UPDATE', 'DELETE') AND customer_id IS NOT NULL
), steps AS (
    SELECT coalesce(c.customer_id, q.customer_id) AS customer_id, 0::BIGINT AS turn,
           c.customer_id IS NOT NULL AS present, c.full_name, c.status_code, c.created_at
    FROM shop_customers c FULL JOIN (FROM queue WHERE turn = 1) q ON q.customer_id = c.customer_id
    UNION ALL
    SELECT q.customer_id, q.turn, query_type != 'DELETE',
           CASE WHEN 'full_name' IN gives THEN q.full_name WHEN present THEN s.full_name END,
           CASE WHEN 'status_code' IN gives THEN q.status_code WHEN present THEN s.status_code END,
           CASE WHEN 'created_at' IN gives THEN q.created_at WHEN present THEN s.created_at
                ELSE date_trunc('second', requested_at) END
    FROM steps s JOIN queue q ON q.customer_id = s.customer_id AND q.turn = s.turn + 1
)
SELECT customer_id, full_name, status_code, created_at
FROM steps
QUALIFY turn = max(turn) OVER (PARTITION BY customer_id) AND present
