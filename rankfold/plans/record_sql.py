"""Reference SQL (DuckDB dialect) for the flat record export, used by the tests."""

FLAT_EXAMPLES_EXPORT_SQL = """
SELECT COALESCE(TEXTO_COMPARACION, '') AS query_tokens, COALESCE(D_EVENTO, '') AS document_tokens,
       CAST(trunc(RANK) AS BIGINT) AS relevance
FROM ranked_judgments WHERE RANK IS NOT NULL
"""
