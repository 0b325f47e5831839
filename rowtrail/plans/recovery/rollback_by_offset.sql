WITH entries AS (SELECT *, change_time > TIMESTAMP '2025-05-31 23:59:50' AS trimmed FROM ${audit_entries}),
restored AS (
    SELECT table_name, row_id FROM entries
    WHERE NOT trimmed AND row_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY change_time DESC, audit_id DESC) = 1
        AND operation_type != 'D'
), present AS (SELECT table_name, row_id FROM ${shop_rows})
SELECT t.table_name, TIMESTAMP '2025-05-31 23:59:50' AS target_time,
       (SELECT count(*) FROM present WHERE table_name = t.table_name) AS rows_now,
       (SELECT count(*) FROM restored WHERE table_name = t.table_name) AS rows_restored,
       (SELECT count(*) FROM (FROM present EXCEPT FROM restored) WHERE table_name = t.table_name) AS rows_lost,
       (SELECT count(*) FROM (FROM restored EXCEPT FROM present) WHERE table_name = t.table_name) AS rows_revived,
       (SELECT count(*) FROM entries WHERE trimmed AND table_name = t.table_name) AS entries_trimmed
FROM ${shop_names} t
