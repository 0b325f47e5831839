WITH tables AS (FROM ${paired_objects} WHERE object_type = 'TABLE'),
compared AS (
    SELECT pair_id, d.object_name AS dev_table, p.object_name AS prod_table,
           len(d.dev_typed) + len(p.prod_typed) AS n_listed, len(list_distinct(d.dev_typed || p.prod_typed)) AS n_either
    FROM tables d JOIN tables p USING (pair_id)
    WHERE d.reason = 'missing' AND p.reason = 'obsolete'
)
SELECT pair_id, dev_table, prod_table, (n_listed - n_either) / n_either AS similarity
FROM compared
WHERE 5 * (n_listed - n_either) >= 4 * n_either
