"""Reference SQL (DuckDB dialect) for the feedback jobs, used by the tests.

Each constant is a complete query over the ``search_feedback`` view and
states the result of the job with the same name in plain window SQL.
"""

JUDGMENTS_SQL = """
WITH rows AS (
  SELECT * FROM search_feedback
  WHERE (vote IS NULL OR vote <> 0)
    AND rater IS NOT NULL AND query_text IS NOT NULL AND doc_text IS NOT NULL),
j AS (
  SELECT rater, query_text, doc_text,
         CAST(COALESCE(SUM(vote), 0) AS BIGINT) AS vote_sum,
         MIN(row_id) AS first_row,
         FIRST(doc_id ORDER BY created_at ASC NULLS LAST, row_id) AS doc_id,
         FIRST(similarity ORDER BY created_at ASC NULLS LAST, row_id) AS similarity
  FROM rows GROUP BY rater, query_text, doc_text),
pairs AS (
  SELECT query_text, doc_text,
         CAST(ROW_NUMBER() OVER (ORDER BY MIN(first_row)) - 1 AS BIGINT) AS pair_id
  FROM j GROUP BY query_text, doc_text),
jp AS (SELECT j.*, p.pair_id FROM j JOIN pairs p USING (query_text, doc_text)),
grp AS (
  SELECT rater, query_text,
         CAST(ROW_NUMBER() OVER (ORDER BY MIN(pair_id), rater) AS BIGINT) AS qid
  FROM jp GROUP BY rater, query_text)
SELECT g.qid, jp.pair_id, jp.rater, jp.query_text, jp.doc_text, jp.doc_id, jp.similarity,
       jp.vote_sum,
       CAST(ROW_NUMBER() OVER (PARTITION BY g.qid ORDER BY jp.vote_sum DESC, jp.pair_id) AS INTEGER)
         AS true_rank
FROM jp JOIN grp g USING (rater, query_text)
"""

BASELINE_NDCG_REPORT_SQL = f"""
WITH judgments AS ({JUDGMENTS_SQL}),
ranked AS (
  SELECT qid, true_rank,
         ROW_NUMBER() OVER (PARTITION BY qid ORDER BY similarity DESC NULLS LAST, pair_id) AS b,
         COUNT(*) OVER (PARTITION BY qid) AS n
  FROM judgments),
ideal AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY qid ORDER BY b DESC) AS p FROM ranked)
SELECT qid, CAST(MAX(n) AS BIGINT) AS n_docs,
       CASE WHEN MAX(n) = 1 THEN 1.0
            ELSE SUM(b / log2(n - true_rank + 2)) / SUM(b / log2(p + 1)) END AS ndcg_baseline
FROM ideal GROUP BY qid
"""

QUERY_JUDGMENTS_SQL = f"""
SELECT * FROM ({JUDGMENTS_SQL}) WHERE qid = 1
"""

QUERY_VOTE_TOTALS_SQL = f"""
WITH t AS (SELECT qid, CAST(SUM(vote_sum) AS BIGINT) AS vote_total FROM ({JUDGMENTS_SQL}) GROUP BY qid)
SELECT qid, vote_total, CAST(ROW_NUMBER() OVER (ORDER BY vote_total, qid) AS BIGINT) AS order_no FROM t
"""

FEEDBACK_ROWS_PAGE_SQL = """
WITH o AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY created_at ASC NULLS LAST, row_id) AS BIGINT) AS position, *
  FROM search_feedback)
SELECT position, row_id, rater, query_text, doc_id, doc_text, similarity, vote, created_at
FROM o WHERE position > 1000 AND position <= 1100
"""

TEXT_CONTAINS_FILTER_SQL = """
SELECT row_id, doc_id FROM search_feedback WHERE contains(doc_text, 'aceite')
"""

FEEDBACK_INGEST_VALIDATE_SQL = """
SELECT * FROM search_feedback
WHERE rater IS NOT NULL AND query_text IS NOT NULL AND doc_text IS NOT NULL
"""

STREAM_VOTE_TOTALS_SQL = """
SELECT rater, query_text, doc_text,
       CAST(COALESCE(SUM(vote), 0) AS BIGINT) AS vote_sum,
       CAST(COUNT(*) AS BIGINT) AS n_rows,
       MIN(created_at) AS first_created_at,
       MAX(created_at) AS last_created_at
FROM search_feedback
WHERE (vote IS NULL OR vote <> 0)
  AND rater IS NOT NULL AND query_text IS NOT NULL AND doc_text IS NOT NULL
GROUP BY rater, query_text, doc_text
"""

JUDGMENTS_CSV_HANDOFF_SQL = f"""
SELECT qid AS QID, query_text AS TEXTO_COMPARACION, doc_text AS D_EVENTO,
       CAST(true_rank AS DOUBLE) AS RANK
FROM ({JUDGMENTS_SQL})
"""

RATER_AGREEMENT_SQL = """
WITH j AS (
  SELECT rater, query_text, doc_text, COALESCE(SUM(vote), 0) AS v FROM search_feedback
  WHERE (vote IS NULL OR vote <> 0) AND rater IS NOT NULL AND query_text IS NOT NULL AND doc_text IS NOT NULL
  GROUP BY ALL),
ordered AS (
  SELECT x.rater, x.query_text, x.doc_text AS better, y.doc_text AS worse
  FROM j x JOIN j y ON x.rater = y.rater AND x.query_text = y.query_text AND x.v > y.v),
compared AS (
  SELECT a.rater, a.better = b.better AS agrees
  FROM ordered a JOIN ordered b ON a.query_text = b.query_text AND a.rater <> b.rater
    AND ((a.better = b.better AND a.worse = b.worse) OR (a.better = b.worse AND a.worse = b.better)))
SELECT j.rater, COALESCE(ANY_VALUE(n.agree), 0)::BIGINT AS n_agree, COALESCE(ANY_VALUE(n.disagree), 0)::BIGINT AS n_disagree,
       ANY_VALUE(n.agree / (n.agree + n.disagree)) AS agreement
FROM j LEFT JOIN (SELECT rater, COUNT(*) FILTER (agrees) AS agree, COUNT(*) FILTER (NOT agrees) AS disagree
                  FROM compared GROUP BY rater) n USING (rater)
GROUP BY j.rater
"""

RELATED_SEARCHES_SQL = r"""
WITH useful AS (
  SELECT trim(regexp_replace(lower(query_text), '\s+', ' ', 'g')) AS search, doc_text FROM search_feedback
  WHERE (vote IS NULL OR vote <> 0) AND rater IS NOT NULL AND query_text IS NOT NULL AND doc_text IS NOT NULL
  GROUP BY ALL HAVING SUM(vote) > 0),
sizes AS (SELECT search, COUNT(*) AS n FROM useful GROUP BY search),
shared AS (
  SELECT a.search, b.search AS related_search, COUNT(*) AS n_shared
  FROM useful a JOIN useful b ON a.doc_text = b.doc_text AND a.search <> b.search GROUP BY ALL),
compared AS (
  SELECT s.*, n_shared / (x.n + y.n - n_shared) AS overlap
  FROM shared s JOIN sizes x ON x.search = s.search JOIN sizes y ON y.search = s.related_search)
SELECT search, CAST(ROW_NUMBER() OVER (PARTITION BY search ORDER BY overlap DESC, related_search) AS INT) AS suggestion_rank,
       related_search, n_shared, overlap
FROM compared QUALIFY suggestion_rank <= 5
"""
