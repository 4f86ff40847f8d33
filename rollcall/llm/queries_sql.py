"""DuckDB reference implementations of the predefined queries, where expressible in SQL. Tests compare the results."""

EXACT_DEDUP = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

EMBEDDING_NEAR_DEDUP = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT links.vec_id, reached.other FROM links JOIN reached ON links.other = reached.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = component_id AS kept
FROM reached GROUP BY vec_id
"""

# Language model score columns that do not depend on the suffix tree. Requires a held_out(doc_id) table.
UNIGRAM_SCORES = r"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS seen FROM tokens ANTI JOIN held_out USING (doc_id) GROUP BY token
)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, (SELECT sum(seen) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id
"""
