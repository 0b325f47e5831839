-- Each audit entry once, with its key as a number where it is one.
SELECT DISTINCT *, CASE WHEN regexp_full_match(pk_value, '-?[0-9]+') THEN TRY_CAST(pk_value AS BIGINT) END AS row_id
FROM audit_log
