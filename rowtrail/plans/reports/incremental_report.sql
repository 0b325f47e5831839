WITH periods (report_id, period_start, period_end) AS (
    VALUES (1, TIMESTAMP '1900-01-01', TIMESTAMP '2025-04-01'),
           (2, TIMESTAMP '2025-04-01', TIMESTAMP '2025-05-01'),
           (3, TIMESTAMP '2025-05-01', TIMESTAMP '2025-06-01')
)
SELECT * FROM ${period_counts}
