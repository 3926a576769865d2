"""Jobs that turn question texts and tokens into vocabulary ids and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.operators import token_ids as ti
from rankfold.operators import wordpieces as wp
from rankfold.sources.tables import read_table
from rankfold.sources.text_files import read_lines

EMBEDDING_WIDTH = 20


def _questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "qa_lists").select(
        "list_id", F.col("context.query").alias("query"), F.col("context.query_tokens").alias("query_tokens"))


def _subword_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wordpiece_vocab").select("token", F.col("line_no").alias("id"))


def wordpiece_vocab_load(spark: SparkSession, path: str) -> DataFrame:
    """A subword vocabulary file as (token, id, vocab_size); id is the 0-based line."""
    lines = read_lines(spark, path)
    size = lines.count()
    return lines.select(F.col("text").alias("token"), F.col("line_no").alias("id"),
                        F.lit(size).cast("bigint").alias("vocab_size"))


def wordpiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question texts split into subword ids, one array per word."""
    return wp.tokenize_texts(_questions(spark, data_dir), "list_id", "query", _subword_vocab(spark, data_dir))


def wordpiece_detokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword ids of each question turned back into space-separated words."""
    vocab = _subword_vocab(spark, data_dir)
    ids = wp.tokenize_texts(_questions(spark, data_dir), "list_id", "query", vocab)
    return wp.detokenize(ids, "list_id", vocab)


def encoder_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, mask and segment arrays of each question, one entry per word."""
    ids = wordpiece_tokens(spark, data_dir)
    cols = wp.encoder_arrays(F.col("word_ids"))
    return ids.select("list_id", *[c.alias(n) for n, c in cols.items()])


def token_id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question tokens as word-vector vocabulary ids, under both unknown-token rules."""
    questions = _questions(spark, data_dir)
    vocab = read_table(spark, data_dir, "word_vectors")
    parts = [ti.lookup_ids(questions, "list_id", "query_tokens", vocab, v)
             .select("list_id", F.lit(v).alias("variant"), "ids") for v in ti.VARIANTS]
    return parts[0].unionByName(parts[1])


def mean_token_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 20-wide embedding of each question's token ids (bucket rule).

    The embedding table is the formula stand-in over ids 0..vocabulary size.
    """
    questions = _questions(spark, data_dir)
    vocab = read_table(spark, data_dir, "word_vectors")
    ids = ti.lookup_ids(questions, "list_id", "query_tokens", vocab, "bucket")
    table_ids = vocab.select((F.col("word_index") + 1).cast("bigint").alias("id")) \
        .unionByName(spark.range(1).select(F.col("id").cast("bigint")))
    table = ti.formula_embeddings(table_ids, EMBEDDING_WIDTH)
    return ti.mean_embedding(ids, "list_id", "ids", table, EMBEDDING_WIDTH) \
        .select("list_id", F.col("embedding").alias("query_embedding"))
