"""Brute-force DuckDB SQL reference implementations of the corpus queries, used in tests."""


def _connected_components_sql(table: str, id_column: str) -> str:
    return f"""
reachable(id, root) AS (
    SELECT {id_column}, {id_column} FROM {table}
    UNION
    SELECT links.id, root FROM links JOIN reachable ON links.other = reachable.id
    WHERE root < links.id
),
components AS (SELECT id AS {id_column}, min(root) AS component_id FROM reachable GROUP BY id)"""


_IS_FINITE_EMBEDDING = (
    "list_count(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"
)

NEAREST_EMBEDDINGS = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings WHERE {_IS_FINITE_EMBEDDING}
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE {_IS_FINITE_EMBEDDING} AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other FROM vectors a JOIN vectors b ON a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9
),
{_connected_components_sql("embeddings", "vec_id")}
SELECT vec_id, (SELECT count(*) FROM links WHERE id = vec_id) AS n_links, component_id,
    vec_id = component_id AS kept
FROM components
"""

TEXT_DUPLICATES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 3, 1)),
        lambda i: concat_ws(' ', words[i + 1], words[i + 2], words[i + 3], words[i + 4])
    )) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
common AS (
    SELECT a.doc_id AS id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
),
links AS (
    SELECT id, other FROM common JOIN sizes a ON a.doc_id = id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
),
{_connected_components_sql("documents", "doc_id")}
SELECT doc_id, n_shingles, component_id, (SELECT count(*) FROM links WHERE id = doc_id) AS n_links
FROM sizes JOIN components USING (doc_id)
"""
