SELECT pair_id,
       count(*) FILTER (reason = 'missing' AND object_type = 'TABLE') AS missing_tables,
       count(*) FILTER (reason = 'changed') AS changed_tables,
       count(*) FILTER (reason = 'obsolete' AND object_type = 'TABLE') AS obsolete_tables,
       count(*) FILTER (reason = 'missing' AND object_type = 'PROCEDURE') AS missing_procedures,
       count(*) FILTER (reason = 'obsolete' AND object_type = 'PROCEDURE') AS obsolete_procedures,
       count(reason) = 0 AS in_sync
FROM ${known_pairs} LEFT JOIN ${paired_objects} USING (pair_id)
GROUP BY pair_id
