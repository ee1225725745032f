"""DuckDB reference queries for some of the corpus jobs, using brute-force pairwise comparison.

The queries run against views named after the tables and are intended for tests on small datasets.
"""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

_REACHABILITY_CTE = """
    reached(id, other) AS (
        SELECT id, id FROM items UNION SELECT id, b FROM reached JOIN links ON other = a),
    groups AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

DOCUMENT_GROUPS_SQL = f"""
    WITH RECURSIVE items AS (
        SELECT doc_id AS id, coalesce({_WORDS.format(_ASCII_LOWER)}, []) AS words FROM documents),
    shingles AS (
        SELECT DISTINCT id, unnest(if(len(words) = 1, words,
            [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])) AS shingle
        FROM items),
    sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
    links AS (
        SELECT one.id AS a, other.id AS b FROM sized one JOIN sized other USING (shingle)
        GROUP BY one.id, other.id, one.size, other.size
        HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))),
    {_REACHABILITY_CTE}
    SELECT id AS doc_id, (SELECT count(*) FROM shingles WHERE id = groups.id) AS n_shingles,
           component_id, id = component_id AS kept
    FROM groups"""

EMBEDDING_GROUPS_SQL = f"""
    WITH RECURSIVE items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
    usable AS MATERIALIZED (
        FROM items WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN v])
                     AND list_bool_or([x <> 0 FOR x IN v])),
    links AS (
        SELECT one.id AS a, other.id AS b FROM usable one JOIN usable other USING (label)
        WHERE one.id <> other.id AND list_cosine_similarity(one.v, other.v) >= 0.98),
    {_REACHABILITY_CTE}
    SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links,
           component_id, id = component_id AS kept
    FROM groups"""
