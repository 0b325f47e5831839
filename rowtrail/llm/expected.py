"""DuckDB reference queries that independently validate the corpus jobs expressible in SQL. Ids must be unique."""

SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
removed AS (SELECT doc_id, unnest(range(place, place + 35)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
texts AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER (PARTITION BY doc_id ORDER BY place)) AS shingle
    FROM words
    QUALIFY place < n OR n = 1
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_common >= 80 * (a.n_shingles + b.n_shingles - n_common)
),
reach AS (SELECT doc_id, doc_id AS one FROM sizes UNION SELECT doc_id, other FROM reach JOIN links USING (one))
SELECT doc_id, n_shingles, min(one) AS component_id, doc_id = min(one) AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""
