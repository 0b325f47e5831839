SELECT pair_id, object_name AS table_name, len(dev_typed) AS dev_columns, coalesce(len(prod_typed), 0) AS prod_columns,
       array_to_string([concat(c.column_name, ':', c.data_type) FOR c IN dev_typed], ',') AS dev_structure,
       array_to_string([concat(c.column_name, ':', c.data_type) FOR c IN prod_typed], ',') AS prod_structure
FROM ${paired_objects}
WHERE reason = 'changed'
