"""Parquet tables of the workload, read with declared schemas.

Reading with a declared schema (instead of inferring it from file footers)
keeps the column types stable across files and lets Spark prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEEDBACK_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("rater", T.StringType()),
    T.StructField("query_text", T.StringType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("doc_text", T.StringType()),
    T.StructField("similarity", T.DoubleType()),
    T.StructField("vote", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

RANKED_JUDGMENTS_SCHEMA = T.StructType([
    T.StructField("QID", T.LongType()),
    T.StructField("TEXTO_COMPARACION", T.StringType()),
    T.StructField("D_EVENTO", T.StringType()),
    T.StructField("RANK", T.DoubleType()),
])

EXAMPLE_TYPE = T.StructType([
    T.StructField("document_id", T.StringType()),
    T.StructField("document", T.StringType()),
    T.StructField("document_tokens", T.ArrayType(T.StringType())),
    T.StructField("relevance", T.LongType()),
])

CONTEXT_TYPE = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("query", T.StringType()),
    T.StructField("query_tokens", T.ArrayType(T.StringType())),
])

QA_LISTS_SCHEMA = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("context", CONTEXT_TYPE),
    T.StructField("examples", T.ArrayType(EXAMPLE_TYPE)),
])

ANSWER_SCORES_SCHEMA = T.StructType([
    T.StructField("list_id", T.LongType()),
    T.StructField("example_no", T.IntegerType()),
    T.StructField("model", T.StringType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

CORPUS_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("text", T.StringType()),
])

WORD_VECTORS_SCHEMA = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("word_index", T.LongType()),
    T.StructField("count", T.LongType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
])

MIXTURE_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("mean", T.ArrayType(T.DoubleType())),
    T.StructField("cov", T.ArrayType(T.ArrayType(T.DoubleType()))),
])

LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

WORDPIECE_VOCAB_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("token", T.StringType()),
])

SCHEMAS = {
    "search_feedback": FEEDBACK_SCHEMA,
    "ranked_judgments": RANKED_JUDGMENTS_SCHEMA,
    "qa_lists": QA_LISTS_SCHEMA,
    "answer_scores": ANSWER_SCORES_SCHEMA,
    "corpus_files": CORPUS_FILES_SCHEMA,
    "word_vectors": WORD_VECTORS_SCHEMA,
    "mixture_params": MIXTURE_SCHEMA,
    "wordpiece_vocab": WORDPIECE_VOCAB_SCHEMA,
    "stopword_lines": LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read any Parquet folder or file, optionally with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
