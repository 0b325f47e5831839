SELECT table_name, pk_value, count(*) AS n_rows
FROM audit_log
WHERE pk_value IS NOT NULL
GROUP BY table_name, pk_value
HAVING 1000 * count(*) >= (SELECT count(pk_value) FROM audit_log)
