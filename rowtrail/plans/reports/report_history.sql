WITH periods (report_id, period_start, period_end) AS (
    VALUES (1, TIMESTAMP '1900-01-01', TIMESTAMP '2025-05-03 09:46:30'),
           (2, TIMESTAMP '2025-05-03 09:46:30', TIMESTAMP '2025-06-01')
)
SELECT report_id, period_end AS report_date, period_start, period_end, ${report_page} AS report_content
FROM ${period_counts}
GROUP BY report_id, period_start, period_end
