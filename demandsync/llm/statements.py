"""Brute-force DuckDB reference queries for validating benchmark overlap and vector search."""

BENCHMARK_OVERLAP = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 13) AS size
    FROM benchmark WHERE len(words) > 0
), windows AS (
    SELECT DISTINCT item_id, size, array_to_string(words[start : start + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM items)
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs
), ahead AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM placed
), phrases AS (
    SELECT doc_id, start, array_to_string(words[1 : size], ' ') AS phrase
    FROM ahead JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS names
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS position
          FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(names), 0) AS n_items,
       sha256(coalesce(array_to_string(names, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""
