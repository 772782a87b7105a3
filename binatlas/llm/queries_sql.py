"""DuckDB equivalents of the queries in `binatlas.llm.queries` that can be expressed in SQL."""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
cells AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w,
                                      lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
                 len(words) AS n_words
          FROM split)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN cells USING (doc_id) GROUP BY 1
),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM cells x JOIN cells y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
          GROUP BY 1, 2)
    JOIN sizes x ON x.doc_id = a
    JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n + y.n - shared)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id)
GROUP BY 1, 2
"""

ARCHIVED_PAYLOADS_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(original < page_id, 'revisit', 'response') AS record_type,
       nullif(original, page_id) AS refers_to
FROM (
    SELECT *, if(strlen(payload) >= 100, min(page_id) OVER (PARTITION BY payload), NULL) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""
