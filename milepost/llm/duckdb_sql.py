"""Brute-force DuckDB reference SQL for the queries with deterministic results."""

EXACT_DUPLICATE_GROUPS = r"""
    SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
        doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(normalized) AS text_sha256
    FROM (
        SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalized
        FROM documents
    )
    WINDOW equal AS (PARTITION BY normalized)
"""

NEAR_DUPLICATE_GROUPS = r"""
    WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS w
        FROM documents
    ), placed AS (
        SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM words
    ), shingles AS (
        SELECT DISTINCT doc_id,
            concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
        FROM placed
        WINDOW text AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place = 1 OR place <= n - 2
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), links AS (
        SELECT a, b
        FROM (
            SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
            FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
        ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)
    ), reachable AS (
        SELECT doc_id, doc_id AS other FROM words
        UNION
        SELECT doc_id, b FROM reachable JOIN links ON a = other
    )
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""
