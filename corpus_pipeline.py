"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written before the next stage reads it.  All but the last return documents with
the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.llm.exact_duplicates import mark_duplicates
from rankfold.llm.frames import WORD_PATTERN, documents, small_side, unused_name, written
from rankfold.llm.language_spans import UNDETERMINED, fit_languages, language_column
from rankfold.llm.piece_lattice import document_codec
from rankfold.llm.queries import default_pieces
from rankfold.llm.simhash_duplicates import near_duplicate_components
from rankfold.llm.source_mixing import mix_sources


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in which no language can be found, and fills in languages that are missing.

    If ``docs`` has no labelled text to learn languages from, only documents without a letter are dropped.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("row"), language_column(model, F.col("text")).language.alias("found"))
    return found.where(F.col("found") != UNDETERMINED).select(
        F.col("row").withField("lang", F.coalesce("row.lang", "found")).alias("row")).select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the newest of documents with equal texts."""
    found = unused_name(docs, "duplicate")
    return mark_duplicates(docs, result_column=found).where(F.col(found).kept).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first of each group of documents whose fingerprints link them."""
    groups = near_duplicate_components(docs, shingle_words=3, max_bits=3)
    dropped = written(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(small_side(dropped), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources meet their target shares of the words."""
    found, copy = unused_name(docs, "mix"), unused_name(docs, "copy")
    mix = mix_sources(docs, F.array("source"), F.regexp_count("text", F.lit(WORD_PATTERN)), result_column=found)
    return mix.select(*docs.columns, F.explode(F.array_repeat(F.lit(1), F.col(found).copies)).alias(copy)).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every text, ready for packing into training sequences."""
    codec = document_codec(docs, default_pieces())
    return docs.select("doc_id", "lang", "source", codec.encode(F.col("text")).ids.alias("piece_ids")).withColumn(
        "n_pieces", F.size("piece_ids"))


STAGES = [
    ("language identification", with_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mixing", mixed),
    ("subword encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
