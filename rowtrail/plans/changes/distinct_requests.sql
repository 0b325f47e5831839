-- Each change request once, with its names in upper case and a list, never null, of what it gives.
SELECT DISTINCT * REPLACE (upper(table_name) AS table_name, upper(query_type) AS query_type),
       coalesce(list_filter(set_columns, lambda given: given IS NOT NULL), []) AS gives
FROM change_requests
