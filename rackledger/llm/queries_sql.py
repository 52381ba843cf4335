"""DuckDB reference implementations of the `queries` that can be expressed in SQL."""

EMBEDDING_TOP_K = """
WITH vectors AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v FROM embeddings
  WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
  SELECT q.vec_id AS query_id, c.vec_id,
    coalesce(list_sum(list_transform(list_zip(q.v, c.v), lambda pair: pair[1] * pair[2])), 0)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 10"""

EXACT_DUPLICATES = r"""
WITH normalised AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
    regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
  FROM documents
)
SELECT doc_id, first_value(doc_id) OVER preferred AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
  row_number() OVER preferred = 1 AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW preferred AS (PARTITION BY content ORDER BY chars DESC, doc_id)"""
