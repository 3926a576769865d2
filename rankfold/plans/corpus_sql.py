"""Reference SQL (DuckDB dialect) for the corpus and vocabulary jobs, used by the tests."""

# Unicode white space as RE2 spells it: ASCII controls, NEL and the separators.
_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

WORD_VECTOR_VOCAB_EXPORT_SQL = "SELECT word_index AS line_no, token FROM word_vectors"

STOPWORD_LIST_SQL = f"""
WITH l AS (SELECT line_no, regexp_replace(text, '^' || chr(65279), '') AS text FROM stopword_lines)
SELECT line_no, split_part(text, chr(9), 1) AS word
FROM l WHERE line_no > 0 AND NOT regexp_matches(text, '^{_SPACE}*$')
"""

WHITESPACE_TOKENS_SQL = r"""
WITH t AS (
  SELECT TEXTO_COMPARACION AS text FROM ranked_judgments
  UNION SELECT D_EVENTO FROM ranked_judgments)
SELECT text, regexp_extract_all(lower(text), '[^ \t\n\r\x0B\f]+') AS tokens
FROM t WHERE text IS NOT NULL
"""

REGEX_TOKENS_SQL = r"""
WITH m AS (
  SELECT path,
         regexp_extract_all(regexp_replace(text, '^' || chr(65279), ''),
                            '#[\p{L}\p{N}_]+|@[\p{L}\p{N}_]+|!+') AS t
  FROM corpus_files)
SELECT path, CAST(generate_subscripts(t, 1) - 1 AS BIGINT) AS token_no, UNNEST(t) AS token FROM m
"""
