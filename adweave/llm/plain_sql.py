"""DuckDB SQL reference implementations of the corpus queries over ``documents``.

These queries favour obvious correctness over performance.
"""

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT
        doc_id,
        length(coalesce(text, '')) AS n_code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS plain
    FROM documents
)
SELECT
    doc_id,
    first(doc_id) OVER (PARTITION BY plain ORDER BY n_code_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY plain) AS group_size,
    doc_id = keep_id AS kept,
    sha256(plain) AS text_sha256
FROM texts
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE
texts AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest([
            array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
        ]) AS shingle
    FROM texts
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM (FROM shingles JOIN sizes USING (doc_id)) AS a
    JOIN (FROM shingles JOIN sizes USING (doc_id)) AS b USING (shingle)
    WHERE a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, partner FROM reachable JOIN links ON reached = links.doc_id
)
SELECT
    doc_id,
    coalesce(n, 0) AS n_shingles,
    (SELECT min(reached) FROM reachable WHERE reachable.doc_id = documents.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = documents.doc_id) AS n_links
FROM documents LEFT JOIN sizes USING (doc_id)
"""
