SELECT pair_id, object_type, object_name, if(in_dev, 'prod', 'dev') AS missing_in
FROM ${paired_objects}
WHERE in_dev != in_prod
