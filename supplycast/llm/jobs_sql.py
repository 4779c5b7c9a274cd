"""DuckDB reference queries that compute the expected results of the corpus jobs on small tables."""

# Covers language_model_scores up to base_score. The byte-level model cannot be expressed in SQL.
WORD_BASELINE_SCORES = r"""
WITH RECURSIVE checksums AS (
    SELECT doc_id, 0 AS step, 4294967295::BIGINT AS crc FROM documents
    UNION ALL
    SELECT doc_id, step + 1,
           xor(crc >> 1, 3988292384 * (xor(crc, ascii((doc_id::VARCHAR)[step // 8 + 1]) >> (step % 8)) & 1))
    FROM checksums WHERE step < 8 * length(doc_id::VARCHAR)
),
folds AS (
    SELECT doc_id, xor(crc, 4294967295) % 10 = 0 AS held_out FROM checksums WHERE step = 8 * length(doc_id::VARCHAR)
),
lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM lowered JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

EMBEDDING_GROUPS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id != b.vec_id AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.93 END
),
reached AS (
    SELECT vec_id, vec_id AS node FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.node
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(node) AS component_id, vec_id = min(node) AS kept
FROM reached GROUP BY vec_id
"""
