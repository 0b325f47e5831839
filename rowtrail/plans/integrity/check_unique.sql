WITH writing AS (SELECT * FROM ${distinct_requests} WHERE table_name = 'GROUPS' AND 'name' IN gives),
renames AS (
    SELECT group_id AS id, name FROM writing
    WHERE query_type = 'UPDATE' AND group_id IN (SELECT id FROM student_groups)
    QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT name, count(*) AS n_rows, count(*) FILTER (written) AS n_written
FROM (
    SELECT name, false AS written FROM student_groups ANTI JOIN renames USING (id)
    UNION ALL SELECT name, true FROM renames
    UNION ALL SELECT name, true FROM writing WHERE query_type = 'INSERT'
)
WHERE name IS NOT NULL
GROUP BY name
HAVING n_rows > 1 AND n_written > 0
