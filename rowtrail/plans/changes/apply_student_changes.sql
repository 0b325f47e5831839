WITH final AS (
    SELECT * FROM ${effective_student_requests}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT id, name, group_id FROM students ANTI JOIN final USING (id)
UNION ALL
SELECT id, name, group_id FROM final WHERE query_type != 'DELETE'
