SELECT 1::BIGINT AS report_id, TIMESTAMP '2025-06-01' AS report_date, ${report_page} AS report_content
FROM (SELECT *, TIMESTAMP '2025-05-03 09:46:30' AS period_start FROM ${change_report})
