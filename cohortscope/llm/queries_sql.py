"""Brute-force DuckDB reference SQL for the corpus queries that have exact expected results."""

import string

_LOWER = f"translate({{}}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

# Connected components. ``links`` must have every edge in both directions and a self-loop per id.
_COMPONENTS_CTE = """
    reached(id, other) AS (
        FROM links UNION SELECT reached.id, links.other FROM reached
        JOIN links ON links.id = reached.other),
    components AS (
        FROM (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
        JOIN (SELECT id, count(*) - 1 AS n_links FROM links GROUP BY id) USING (id))
"""

LINE_DEDUP_SQL = rf"""
    WITH parts AS (
        SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
    lines AS (SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM parts),
    keyed AS (
        SELECT *, {_LOWER.format("trim(line, E' \t\n\f\r' || chr(11))")} AS key FROM lines),
    judged AS (
        SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER alike >= 3
            AND doc_id < max(doc_id) OVER alike AS dropped
        FROM keyed WINDOW alike AS (PARTITION BY key))
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
            AS kept_sha256
    FROM judged GROUP BY doc_id
"""

VECTOR_DEDUP_SQL = f"""
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
            AND len([x FOR x IN embedding IF x <> 0]) > 0),
    links(id, other) AS (
        SELECT a.vec_id, b.vec_id FROM usable a JOIN usable b USING (label)
        WHERE CASE WHEN len(a.vector) = len(b.vector)
            THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
        UNION SELECT vec_id, vec_id FROM embeddings),
    {_COMPONENTS_CTE}
    SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM components
"""

DOCUMENT_DEDUP_SQL = rf"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all({_LOWER.format("text")}, '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    words AS (
        SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n
        FROM texts),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM words QUALIFY place <= greatest(n - 5, 0)),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
    pairs AS (
        SELECT a.doc_id AS id, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT id, other FROM pairs JOIN sizes a ON a.doc_id = id JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 80 * (a.size + b.size - common)
        UNION SELECT doc_id, doc_id FROM documents),
    {_COMPONENTS_CTE}
    SELECT id AS doc_id, coalesce(size, 0) AS n_shingles, component_id, n_links,
        id = component_id AS kept
    FROM components LEFT JOIN sizes ON sizes.doc_id = id
"""
