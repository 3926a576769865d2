"""Reference SQL (DuckDB dialect) for the answer-list jobs, used by the tests."""

_EXAMPLES = """
ex AS (
  SELECT list_id, CAST(i - 1 AS INTEGER) AS example_no, examples[i] AS e
  FROM (SELECT list_id, examples, generate_subscripts(examples, 1) AS i FROM qa_lists)),
sc AS (
  SELECT list_id, example_no, model,
         FIRST(score ORDER BY scored_at DESC, score DESC NULLS LAST) AS score
  FROM answer_scores GROUP BY list_id, example_no, model),
m AS (SELECT DISTINCT model FROM answer_scores)
"""

PADDED_LISTS_SQL = """
SELECT list_id,
       list_transform(range(50), lambda i: CASE WHEN i < len(examples)
                                   THEN COALESCE(examples[i + 1].relevance, -1) ELSE -1 END) AS labels,
       list_transform(range(50), lambda i: i < len(examples)) AS mask,
       CAST(len(examples) AS INTEGER) AS list_size
FROM qa_lists
"""

MASK_PADDED_SCORES_SQL = f"""
WITH {_EXAMPLES},
slots AS (
  SELECT l.list_id, m.model, CAST(s.slot AS INTEGER) AS slot
  FROM qa_lists l CROSS JOIN m CROSS JOIN range(50) s(slot)),
f AS (
  SELECT slots.list_id, slots.model, slots.slot,
         CAST(COALESCE(ex.e.relevance, -1) AS BIGINT) AS label, sc.score
  FROM slots
  LEFT JOIN ex ON ex.list_id = slots.list_id AND ex.example_no = slots.slot
  LEFT JOIN sc ON sc.list_id = slots.list_id AND sc.example_no = slots.slot AND sc.model = slots.model)
SELECT list_id, model, slot, label, score,
       CASE WHEN label >= 0 AND score IS NOT NULL THEN score
            ELSE lowest - 0.00001 END AS masked_score
FROM f LEFT JOIN (SELECT model, MIN(score) AS lowest FROM sc GROUP BY model) USING (model)
"""

LISTS_SORTED_BY_SCORE_SQL = f"""
WITH {_EXAMPLES},
present AS (SELECT DISTINCT list_id, model FROM sc)
SELECT p.list_id, p.model,
       LIST(ex.e.document_id ORDER BY sc.score DESC NULLS LAST, ex.example_no) AS document_ids
FROM present p JOIN ex ON ex.list_id = p.list_id
LEFT JOIN sc ON sc.list_id = ex.list_id AND sc.example_no = ex.example_no AND sc.model = p.model
GROUP BY p.list_id, p.model
"""

TOP_ANSWERS_SQL = f"""
WITH {_EXAMPLES},
r AS (
  SELECT ex.list_id, sc.model, ex.e.document_id AS document_id,
         COALESCE(array_to_string(ex.e.document_tokens, ' '), '') AS answer, sc.score,
         ROW_NUMBER() OVER (PARTITION BY ex.list_id, sc.model ORDER BY sc.score DESC, ex.example_no) AS rk
  FROM ex JOIN sc ON sc.list_id = ex.list_id AND sc.example_no = ex.example_no
  WHERE sc.score IS NOT NULL)
SELECT r.list_id, r.model, CAST(r.rk AS INTEGER) AS answer_rank, l.context.query AS query,
       r.document_id, r.answer, r.score
FROM r JOIN qa_lists l ON l.list_id = r.list_id WHERE r.rk <= 5
"""

PREDICTION_DENSE_RANK_SQL = f"""
WITH {_EXAMPLES}
SELECT ex.list_id, sc.model, ex.example_no, sc.score,
       CAST(DENSE_RANK() OVER (PARTITION BY ex.list_id, sc.model ORDER BY sc.score) AS INTEGER) AS model_rank
FROM ex JOIN sc ON sc.list_id = ex.list_id AND sc.example_no = ex.example_no
WHERE sc.score IS NOT NULL
"""

_RANKED = f"""
WITH {_EXAMPLES},
r AS (
  SELECT ex.list_id, m.model, ex.example_no, CAST(ex.e.relevance AS DOUBLE) AS rel, sc.score
  FROM ex CROSS JOIN m
  LEFT JOIN sc ON sc.list_id = ex.list_id AND sc.example_no = ex.example_no AND sc.model = m.model
  WHERE ex.example_no < 50 AND ex.e.relevance IS NOT NULL),
p AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY list_id, model ORDER BY score DESC NULLS LAST, example_no) AS pp,
            ROW_NUMBER() OVER (PARTITION BY list_id, model ORDER BY rel DESC, example_no) AS pq
  FROM r),
ks AS (SELECT * FROM (VALUES (1), (3), (5), (10)) t(k)),
agg AS (
  SELECT list_id, model, k,
         SUM(CASE WHEN pp <= k THEN (pow(2, rel) - 1) / log2(pp + 1) ELSE 0 END) AS dcg,
         SUM(CASE WHEN pq <= k THEN (pow(2, rel) - 1) / log2(pq + 1) ELSE 0 END) AS idcg
  FROM p CROSS JOIN ks GROUP BY list_id, model, k),
nd AS (
  SELECT l.list_id, m.model, CAST(ks.k AS INTEGER) AS k,
         CASE WHEN COALESCE(agg.idcg, 0) > 0 THEN agg.dcg / agg.idcg ELSE 0.0 END AS ndcg
  FROM qa_lists l CROSS JOIN m CROSS JOIN ks
  LEFT JOIN agg ON agg.list_id = l.list_id AND agg.model = m.model AND agg.k = ks.k)
"""

NDCG_AT_K_SQL = _RANKED + "SELECT list_id, model, k, ndcg FROM nd"

RANKER_COMPARISON_SQL = _RANKED + """
SELECT l.list_id,
       MAX(CASE WHEN nd.model = 'lin-2022.11' THEN nd.ndcg END) AS ndcg_old,
       MAX(CASE WHEN nd.model = 'dnn-2023.01' THEN nd.ndcg END) AS ndcg_new,
       MAX(CASE WHEN nd.model = 'dnn-2023.01' THEN nd.ndcg END)
         - MAX(CASE WHEN nd.model = 'lin-2022.11' THEN nd.ndcg END) AS delta,
       CAST(len(ANY_VALUE(l.examples)) AS BIGINT) AS n_examples,
       CAST(COALESCE(list_sum(list_transform(ANY_VALUE(l.examples), lambda e: e.relevance)), 0) AS BIGINT) AS label_total
FROM qa_lists l LEFT JOIN nd ON nd.list_id = l.list_id AND nd.k = 10
GROUP BY l.list_id
"""

APPROX_NDCG_LOSS_SQL = f"""
WITH {_EXAMPLES},
k AS (
  SELECT ex.list_id, sc.model, ex.example_no, CAST(ex.e.relevance AS DOUBLE) AS l, sc.score AS s
  FROM ex JOIN sc ON sc.list_id = ex.list_id AND sc.example_no = ex.example_no
  WHERE ex.example_no < 50 AND ex.e.relevance IS NOT NULL AND sc.score IS NOT NULL),
pos AS (
  SELECT a.list_id, a.model, a.example_no, ANY_VALUE(a.l) AS l,
         1 + SUM(CASE WHEN a.example_no <> b.example_no THEN 1 / (1 + exp(-(b.s - a.s) / 0.1)) ELSE 0 END) AS r
  FROM k a JOIN k b ON a.list_id = b.list_id AND a.model = b.model
  GROUP BY a.list_id, a.model, a.example_no),
dcg AS (SELECT list_id, model, SUM((pow(2, l) - 1) / log2(1 + r)) AS dcg FROM pos GROUP BY list_id, model),
ideal AS (
  SELECT list_id, model, l,
         ROW_NUMBER() OVER (PARTITION BY list_id, model ORDER BY l DESC) AS p
  FROM k),
idcg AS (SELECT list_id, model, SUM((pow(2, l) - 1) / log2(1 + p)) AS idcg FROM ideal GROUP BY list_id, model)
SELECT l.list_id, m.model,
       CASE WHEN COALESCE(i.idcg, 0) > 0 THEN -d.dcg / i.idcg ELSE 0.0 END AS loss
FROM qa_lists l CROSS JOIN m
LEFT JOIN dcg d ON d.list_id = l.list_id AND d.model = m.model
LEFT JOIN idcg i ON i.list_id = l.list_id AND i.model = m.model
"""

MASKED_AUC_SQL = f"""
WITH {_EXAMPLES},
k AS (
  SELECT sc.model, sc.score AS s, ex.e.relevance AS rel
  FROM ex JOIN sc ON sc.list_id = ex.list_id AND sc.example_no = ex.example_no
  WHERE ex.e.relevance IS NOT NULL AND sc.score IS NOT NULL),
c AS (
  SELECT model, s, SUM(CASE WHEN rel > 0 THEN 1 ELSE 0 END) AS np,
         SUM(CASE WHEN rel = 0 THEN 1 ELSE 0 END) AS nn
  FROM k GROUP BY model, s),
w AS (
  SELECT *, COALESCE(SUM(nn) OVER (PARTITION BY model ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM c)
SELECT model,
       CASE WHEN SUM(np) > 0 AND SUM(nn) > 0
            THEN SUM(np * (below + 0.5 * nn)) / (SUM(np) * SUM(nn)) END AS auc,
       CAST(COALESCE(SUM(np), 0) AS BIGINT) AS n_pos, CAST(COALESCE(SUM(nn), 0) AS BIGINT) AS n_neg
FROM m LEFT JOIN w USING (model) GROUP BY model
"""

GROUP_LISTS_SQL = """
SELECT QID AS qid,
       FIRST(TEXTO_COMPARACION ORDER BY RANK ASC NULLS LAST, D_EVENTO ASC NULLS LAST, TEXTO_COMPARACION ASC NULLS LAST) AS query,
       LIST({'rank': RANK, 'document': D_EVENTO} ORDER BY RANK ASC NULLS LAST, D_EVENTO ASC NULLS LAST, TEXTO_COMPARACION ASC NULLS LAST) AS entries,
       CAST(COUNT(*) AS INTEGER) AS n_entries
FROM ranked_judgments GROUP BY QID
"""
