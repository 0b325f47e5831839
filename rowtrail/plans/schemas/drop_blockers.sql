WITH obsolete AS (FROM ${paired_objects} WHERE object_type = 'TABLE' AND NOT in_dev)
SELECT o.pair_id, k.owner, k.constraint_name, k.table_name, o.object_name AS obsolete_table
FROM obsolete o JOIN ${resolved_keys} k ON k.r_owner = o.prod AND k.r_table_name = o.object_name
WHERE NOT EXISTS (FROM obsolete d WHERE d.pair_id = o.pair_id AND d.prod = k.owner AND d.object_name = k.table_name)
