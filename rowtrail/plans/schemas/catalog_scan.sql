WITH sides AS (
    SELECT pair_id, 'dev' AS side, upper(dev_schema) AS owner FROM schema_pairs
    UNION ALL SELECT pair_id, 'prod', upper(prod_schema) FROM schema_pairs
)
SELECT pair_id, side, owner, count(*) FILTER (object_type = 'SCHEMA') > 0 AS known,
       if(known, count(DISTINCT object_name) FILTER (object_type = 'TABLE'), NULL) AS n_tables,
       if(known, count(DISTINCT object_name) FILTER (object_type = 'PROCEDURE'), NULL) AS n_procedures
FROM sides LEFT JOIN catalog_objects USING (owner)
GROUP BY pair_id, side, owner
