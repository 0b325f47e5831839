WITH common AS (FROM ${paired_objects} WHERE object_type = 'TABLE' AND in_dev AND in_prod),
d AS (SELECT DISTINCT pair_id, c.* FROM common JOIN catalog_columns c ON c.owner = dev AND c.table_name = object_name),
p AS (SELECT DISTINCT pair_id, c.* FROM common JOIN catalog_columns c ON c.owner = prod AND c.table_name = object_name)
SELECT pair_id, table_name, column_name,
       CASE WHEN p.owner IS NULL THEN 'only_in_dev'
            WHEN d.owner IS NULL THEN 'only_in_prod'
            WHEN d.data_type IS DISTINCT FROM p.data_type THEN 'type'
            WHEN d.data_length != p.data_length OR d.data_precision IS DISTINCT FROM p.data_precision
                 OR d.data_scale IS DISTINCT FROM p.data_scale THEN 'size'
            WHEN d.nullable IS DISTINCT FROM p.nullable THEN 'nullability'
       END AS difference,
       d.data_type AS dev_type, p.data_type AS prod_type
FROM d FULL JOIN p USING (pair_id, table_name, column_name)
WHERE difference IS NOT NULL
