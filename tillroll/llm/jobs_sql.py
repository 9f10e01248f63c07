"""Brute-force DuckDB reference queries, used in tests to verify the corpus jobs that can be expressed in SQL."""

_FINITE = "embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0"

_GROUPS = """
reach (id, other) AS (
    SELECT id, other FROM links UNION SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.id
),
grouped AS (
    FROM (SELECT id, least(id, min(other)) AS component_id FROM reach GROUP BY id)
    JOIN (SELECT id, count(*) AS n_links FROM links GROUP BY id) USING (id)
)"""

NEAREST_VECTORS = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v FROM embeddings WHERE {_FINITE}
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE {_FINITE} AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other FROM vectors a JOIN vectors b ON a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.9
),{_GROUPS}
SELECT vec_id, coalesce(n_links, 0) AS n_links, coalesce(grouped.component_id, vec_id) AS component_id,
    coalesce(grouped.component_id, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN grouped ON id = vec_id
"""

TEXT_DUPLICATES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
),
sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, least(len(words), 1))), lambda i: array_to_string(words[i + 1 : i + 5], ' ')
    )) AS shingles FROM worded
),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS id, b.doc_id AS other FROM entries a JOIN entries b USING (shingle) WHERE a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),{_GROUPS}
SELECT doc_id, len(shingles) AS n_shingles, coalesce(component_id, doc_id) AS component_id,
    coalesce(n_links, 0) AS n_links
FROM sets LEFT JOIN grouped ON id = doc_id
"""
