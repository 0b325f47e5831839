-- The requested pairs whose two schemas exist.
SELECT pair_id, upper(dev_schema) AS dev, upper(prod_schema) AS prod
FROM schema_pairs
WHERE upper(dev_schema) IN (SELECT owner FROM catalog_objects WHERE object_type = 'SCHEMA')
  AND upper(prod_schema) IN (SELECT owner FROM catalog_objects WHERE object_type = 'SCHEMA')
