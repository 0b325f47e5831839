SELECT pair_id, prod AS owner, object_type, object_name FROM ${paired_objects} WHERE NOT in_dev
