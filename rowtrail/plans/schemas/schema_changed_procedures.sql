SELECT pair_id, o.object_name,
       length(coalesce(d.body, '')) AS dev_length, length(coalesce(p.body, '')) AS prod_length
FROM ${paired_objects} o
LEFT JOIN ${procedure_bodies} d ON d.owner = dev AND d.object_name = o.object_name
LEFT JOIN ${procedure_bodies} p ON p.owner = prod AND p.object_name = o.object_name
WHERE object_type = 'PROCEDURE' AND in_dev AND in_prod AND coalesce(d.body, '') != coalesce(p.body, '')
