WITH obsolete AS (FROM ${paired_objects} WHERE NOT in_dev),
lines AS (
    SELECT owner, object_type, object_name, generate_subscripts(source_lines, 1) AS place, unnest(source_lines) AS source
    FROM (SELECT DISTINCT * FROM catalog_objects WHERE object_type IN ('PROCEDURE', 'FUNCTION', 'PACKAGE', 'TRIGGER'))
), tails AS (
    SELECT *, unnest([code[n:] FOR n IN range(1, length(code))]) AS tail
    FROM (SELECT *, ' ' || split_part(source.text, '--', 1) AS code FROM lines)
    WHERE regexp_matches(code, '(?i)from|join|into|update')
), uses AS (
    SELECT *, regexp_extract(tail, '^[^A-Za-z0-9_$#](?i:from|join|into|update)[ \t]+("[^"]*"|[A-Za-z0-9_$#]+)', 1) AS name
    FROM tails
    WHERE name != ''
)
SELECT o.pair_id, u.object_type, u.object_name, o.object_name AS table_name,
       count(DISTINCT place) AS n_lines, min(source.line) AS first_line
FROM obsolete o JOIN uses u ON u.owner = o.prod AND o.object_name = if(name[1] = '"', name[2:-2], upper(name))
WHERE o.object_type = 'TABLE' AND NOT EXISTS (
    FROM obsolete d WHERE d.pair_id = o.pair_id AND d.object_type = u.object_type AND d.object_name = u.object_name)
GROUP BY ALL
