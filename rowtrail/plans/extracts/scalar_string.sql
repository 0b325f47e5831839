SELECT customer_id, nullif(trim(replace(full_name, chr(10), ' '), ' '), '') AS tidy_name,
       upper(substr(trim(full_name, ' '), 1, 1)) AS initial, nullif(split_part(full_name, ',', 1), '') AS logged_name,
       suffix(full_name, ' ') AS ends_in_space, concat(rtrim(full_name, ' '), ' (', status_code, ')') AS label
FROM shop_customers
