"""Text vectors: the mean word vector of a text, and the judged pairs they score.

The same text appears on many feedback rows, so texts are made distinct
first, numbered, and tokenized once.  Token occurrences are joined to the
word-vector table and summed per text with MLlib's ``Summarizer``, a JVM
aggregate that combines partial sums in every task before the shuffle.

The word-vector table is a model, not data: it does not grow with the log.
It is broadcast only after its row count is checked.  With a larger table, texts
are dealt into shares, and each share gets the vectors of its different words
once; so what is shuffled doesn't grow with every occurrence of a word.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankfold.functions import text as tx
from rankfold.functions import vectors as vx
from rankfold.operators.ids import dense_index, materialize

TEXTS_PER_TASK = 1_000  # texts tokenized and summed together; a text table is too small in bytes to be split by size
MAX_TASKS = 20_000  # from here on tasks take more texts each
MAX_BROADCAST_VALUES = 20_000_000  # tokens x width of the largest word-vector table sent to every task
SHARE_TOKENS = 200_000  # tokens of the texts that one task gives vectors to, where the table is larger


def vector_width(word_vectors: DataFrame) -> int:
    """Width of the model's vectors, read from one row."""
    row = word_vectors.select(F.size("vector").alias("n")).first()
    if row is None:
        raise ValueError("the word-vector table is empty")
    return int(row["n"])


def is_small(word_vectors: DataFrame) -> bool:
    """Whether every task can hold the model, counted as tokens times vector width (about 160 MB at the bound)."""
    return word_vectors.count() * vector_width(word_vectors) <= MAX_BROADCAST_VALUES


def vocab_side(word_vectors: DataFrame, token: str = "_rf_tok", vector: str = "_rf_vec") -> DataFrame:
    """(token, vector as doubles) of a model that ``is_small``, for broadcast."""
    return F.broadcast(word_vectors.select(F.col("token").alias(token), F.col("vector").cast("array<double>").alias(vector)))


def known_means(found: np.ndarray, lengths: np.ndarray, table: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean vectors of texts and how many of their tokens are known, from the place of every token in ``table`` (-1: unknown).

    ``lengths`` are the tokens of each text, and ``times`` is how often each token is in the model, usually once.  A text
    without known tokens gets zeros.
    """
    vectors, counts = np.zeros((len(lengths), table.shape[1])), np.zeros(len(lengths), np.int32)
    for k, own in enumerate(np.split(found, np.cumsum(lengths)[:-1])):
        rows, n = np.unique(own[own >= 0], return_counts=True)
        counts[k] = n @ times[rows]
        vectors[k] = n @ table[rows] / max(1, counts[k])
    return vectors, counts


def _share_means(key: list[str]):
    """For the texts of a share (``key``, _rf_tokens) and the words they hold: mean vectors and how many tokens are known."""
    def means(texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        if texts.empty or words.empty:
            return pd.DataFrame({name: [] for name in (*key, "vector", "n_known")})
        row_of, known = pd.factorize(words["_rf_tok"])
        table, times = np.zeros((len(known), len(words["_rf_vec"].iloc[0]))), np.bincount(row_of)
        np.add.at(table, row_of, np.stack(words["_rf_vec"]))
        found = pd.Index(known).get_indexer(np.concatenate(list(texts["_rf_tokens"])))
        vectors, counts = known_means(found, np.array([len(own) for own in texts["_rf_tokens"]]), table, times)
        out = texts[key].assign(vector=list(vectors), n_known=counts)
        return out[out["n_known"] > 0]
    return means


def means_by_share(texts: DataFrame, key: list[str], tokens: Column, word_vectors: DataFrame) -> DataFrame:
    """(*key, vector, n_known) for rows with a known token among ``tokens``, an array; for models of any size."""
    held = texts.select(*key, tokens.alias("_rf_tokens")).filter(F.size("_rf_tokens") > 0)
    shares = 1 + (held.agg(F.sum(F.size("_rf_tokens"))).first()[0] or 0) // SHARE_TOKENS
    held = held.withColumn("_rf_share", F.pmod(F.xxhash64(*key), F.lit(shares)).cast("int"))
    words = held.select(F.col("_rf_share").alias("_rf_part"), F.explode("_rf_tokens").alias("_rf_tok")).distinct().join(
        word_vectors.select(F.col("token").alias("_rf_tok"), F.col("vector").alias("_rf_vec")), "_rf_tok")
    schema = T.StructType([*texts.select(*key).schema, T.StructField("vector", T.ArrayType(T.DoubleType())),
                           T.StructField("n_known", T.IntegerType())])
    return held.groupBy("_rf_share").cogroup(words.groupBy("_rf_part")).applyInPandas(_share_means(key), schema)


def numbered_texts(texts: DataFrame, name: str = "texts") -> DataFrame:
    """Distinct non-null values of column ``text`` with a unique ``text_id``.

    Written to the shared checkpoint folder, so every later join sees the
    same ids even when a task is recomputed.
    """
    distinct = texts.select("text").filter(F.col("text").isNotNull()).distinct()
    numbered = distinct.withColumn("text_id", F.monotonically_increasing_id())
    written = materialize(numbered, name)
    return written.repartition(min(MAX_TASKS, max(1, written.count() // TEXTS_PER_TASK)), "text_id")


def vectors_by_id(numbered: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """(text_id, vector, n_known) for numbered texts (text_id, text).

    Tokens follow the corpus word rule, are lower-cased and must equal a
    model token exactly; every occurrence counts.  A text with no known
    token gets a zero vector.
    """
    width = vector_width(word_vectors)
    means = _broadcast_means(numbered, word_vectors) if is_small(word_vectors) else means_by_share(
        numbered, ["text_id"], F.transform(tx.word_tokens(F.col("text")), F.lower), word_vectors)
    return (numbered.select("text_id").join(means, "text_id", "left")
            .select("text_id",
                    F.coalesce("vector", vx.zeros(width)).alias("vector"),
                    F.coalesce("n_known", F.lit(0)).alias("n_known")))


def _broadcast_means(numbered: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """(text_id, n_known, vector) for texts with a known token."""
    tokens = numbered.select("text_id", F.explode(tx.word_tokens(F.col("text"))).alias("token"))
    # Vectors are converted once per vocabulary entry, not once per token occurrence.
    side = vocab_side(word_vectors)
    side = side.select("_rf_tok", array_to_vector("_rf_vec").alias("_rf_vec"))
    known = tokens.join(side, F.lower("token") == F.col("_rf_tok"))
    sums = (known.groupBy("text_id")
            .agg(Summarizer.sum(F.col("_rf_vec")).alias("_rf_sum"),
                 F.count(F.lit(1)).cast("int").alias("n_known")))
    return sums.select("text_id", "n_known",
                       F.transform(vector_to_array("_rf_sum"),
                                   lambda x: x / F.col("n_known")).alias("vector"))


def text_vectors(texts: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """One row per distinct text: text, vector (mean of known word vectors), n_known."""
    numbered = numbered_texts(texts)
    return (numbered.join(vectors_by_id(numbered, word_vectors), "text_id")
            .select("text", "vector", "n_known"))


def feedback_texts(feedback: DataFrame) -> DataFrame:
    """Query and document texts of a feedback log, one column ``text``."""
    return (feedback.select(F.col("query_text").alias("text"))
            .unionByName(feedback.select(F.col("doc_text").alias("text"))))


def text_key(text: Column) -> Column:
    """128 bits that stand for a text in joins, so that long texts are not shuffled once more."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def keyed(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``query_key`` and ``doc_key`` instead of their texts."""
    return pairs.select(*[c for c in pairs.columns if c not in ("query_text", "doc_text")],
                        text_key(F.col("query_text")).alias("query_key"), text_key(F.col("doc_text")).alias("doc_key"))


def vectors_by_key(texts: DataFrame, word_vectors: DataFrame, known_only: bool = False, with_length: bool = False) -> DataFrame:
    """(key, vector) for the distinct values of column ``text``, or those with a known word; ``key`` is their ``text_key``.

    ``with_length`` adds ``length``, the number of characters.
    """
    numbered = numbered_texts(texts)
    keys = numbered.select("text_id", text_key(F.col("text")).alias("key"), *[F.length("text").alias("length")] * with_length)
    vectors = vectors_by_id(numbered, word_vectors)
    return keys.join(vectors.filter(F.col("n_known") > 0) if known_only else vectors, "text_id").drop("text_id", "n_known")


def judged_pairs(judged_rows: DataFrame) -> DataFrame:
    """(pair_id, query_key, doc_key): judged pairs numbered 0.. by smallest row_id, with the keys of their texts."""
    keyed = judged_rows.select("row_id", text_key(F.col("query_text")).alias("query_key"),
                               text_key(F.col("doc_text")).alias("doc_key"))
    pairs = keyed.groupBy("query_key", "doc_key").agg(F.min("row_id").alias("_rf_first"))
    return dense_index(pairs, ["_rf_first"], "pair_id").drop("_rf_first")


def attach_vectors(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``pairs`` with what ``vectors`` (from ``key`` on) has for both texts: column ``vector`` as ``q`` and ``d``,
    and every other column under its own name after ``q_`` and ``d_``.

    Plain equi-joins: adaptive execution broadcasts the vector side when it is small at run time and splits a skewed
    text (one very common query) across tasks otherwise.
    """
    for side, key in (("q", "query_key"), ("d", "doc_key")):
        own = [F.col(c).alias(side if c == "vector" else f"{side}_{c}") for c in vectors.columns if c != "key"]
        pairs = pairs.join(vectors.select(F.col("key").alias(key), *own), key)
    return pairs
