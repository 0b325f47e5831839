SELECT owner, table_name, r_table_name AS depends_on, count(*) AS n_keys
FROM ${resolved_keys}
WHERE r_owner = owner
GROUP BY ALL
