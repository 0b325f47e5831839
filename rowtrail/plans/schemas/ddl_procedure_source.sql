WITH missing AS (
    SELECT pair_id, o.object_name, coalesce(body, '') AS text,
           'CREATE OR REPLACE PROCEDURE "' || prod || '"."' || o.object_name || '"' AS heading,
           length(regexp_extract(text, '(?i)^[ \t\r\n]*procedure[ \t\r\n]+("[^"]*"|[^ \t\r\n(]+)')) AS opening
    FROM ${paired_objects} o LEFT JOIN ${procedure_bodies} b ON b.owner = dev AND b.object_name = o.object_name
    WHERE object_type = 'PROCEDURE' AND NOT in_prod
), trimmed AS (
    SELECT *, rtrim(heading || if(opening > 0, substr(text, opening + 1), ' AS' || chr(10) || text),
                    ' ' || chr(9) || chr(10) || chr(13)) AS statement
    FROM missing
)
SELECT pair_id, object_name, statement || if(suffix(statement, ';'), '', ';') AS ddl FROM trimmed
