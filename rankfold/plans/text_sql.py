"""Reference SQL (DuckDB dialect) for the token-id jobs, used by the tests."""

_QUESTION_TOKENS = """
WITH q AS (SELECT list_id, context.query_tokens AS toks FROM qa_lists),
occ AS (
  SELECT list_id, UNNEST(toks) AS token, generate_subscripts(toks, 1) AS pos
  FROM q WHERE toks IS NOT NULL),
ids AS (
  SELECT o.list_id, o.pos, w.word_index
  FROM occ o LEFT JOIN word_vectors w ON w.token = o.token)
"""

TOKEN_ID_LOOKUP_SQL = _QUESTION_TOKENS + """,
variants AS (SELECT * FROM (VALUES ('bucket', 1, 0), ('drop', 0, -1)) v(variant, shift, unknown)),
agg AS (
  SELECT ids.list_id, v.variant,
         list(CAST(COALESCE(ids.word_index + v.shift, v.unknown) AS BIGINT) ORDER BY ids.pos) AS ids
  FROM ids, variants v GROUP BY ids.list_id, v.variant)
SELECT q.list_id, v.variant,
       CASE WHEN q.toks IS NULL THEN NULL ELSE COALESCE(agg.ids, CAST([] AS BIGINT[])) END AS ids
FROM q CROSS JOIN variants v
LEFT JOIN agg ON agg.list_id = q.list_id AND agg.variant = v.variant
"""

MEAN_TOKEN_EMBEDDING_SQL = _QUESTION_TOKENS + """,
dims AS (SELECT range AS d FROM range(20)),
m AS (
  SELECT ids.list_id, dims.d,
         AVG(((COALESCE(ids.word_index + 1, 0) * 31 + dims.d * 17) % 101 - 50) / 100.0) AS v
  FROM ids, dims GROUP BY ids.list_id, dims.d)
SELECT q.list_id, list(COALESCE(m.v, 0.0) ORDER BY dims.d) AS query_embedding
FROM q CROSS JOIN dims LEFT JOIN m ON m.list_id = q.list_id AND m.d = dims.d
GROUP BY q.list_id
"""
