"""Graded lists for a listwise ranker, made from judgments of a feedback log.

A query's judgments are one list, and its votes are the grades.  Features come from the
texts and the logged similarity alone, so the ranker can score documents that nobody has
voted on.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.functions import vectors as vx
from rankfold.models.listwise import LIST_SIZE
from rankfold.operators import text_vectors as tv
from rankfold.operators.ids import materialize, rank_within


def judgment_features(judgments: DataFrame, texts: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """(qid, pair_id, split, relevance, features): relevance is the vote total, 0 if negative.

    ``judgments`` have the keys of their texts, and ``texts`` holds the texts themselves.  Only the unscaled features are
    written.

    Features are the products of the components of both text vectors, their cosine and distance, the similarity (0 if
    missing), whether there is one, and the logarithm of the document's length, each in standard deviations.  A last
    feature is always 1.
    """
    pairs = judgments.select(
        "qid", "pair_id", "split", "query_key", "doc_key", F.greatest("vote_sum", F.lit(0)).alias("relevance"), F.coalesce("similarity", F.lit(0.0)).alias("near"),
        F.col("similarity").isNotNull().cast("double").alias("known"))
    both = tv.attach_vectors(pairs, tv.vectors_by_key(texts, word_vectors, with_length=True))
    rows = materialize(both.select("qid", "pair_id", "split", "relevance", F.concat(
        F.zip_with("q", "d", lambda a, b: a * b),
        F.array(F.coalesce(vx.cosine("q", "d"), F.lit(0.0)), vx.euclidean("q", "d"), "near", "known",
                F.log1p(F.col("d_length").cast("double")))).alias("features")),
        "judgment-features")
    spread = rows.select(Summarizer.std(array_to_vector("features")).alias("s")).first()["s"]
    if spread is None:
        return rows
    scale = F.array(*[F.lit(1.0 / s if s > 0 else 0.0) for s in spread.toArray().tolist()])
    return rows.withColumn("features", F.concat(F.zip_with("features", scale, lambda x, s: x * s), F.array(F.lit(1.0))))


def training_lists(features: DataFrame, list_size: int = LIST_SIZE) -> DataFrame:
    """(split, labels, x) in lists of up to ``list_size``; a query with more judgments gives several lists, mixed by a hash."""
    placed = rank_within(features, ["qid"], [F.xxhash64("pair_id"), "pair_id"], "_rf_place")
    part = F.floor((F.col("_rf_place") - 1) / list_size).alias("part")
    return placed.groupBy("qid", "split", part).agg(
        F.array_sort(F.collect_list(F.struct("pair_id", "relevance", "features"))).alias("e")).select(
        "split", F.transform("e", lambda x: x["relevance"].cast("double")).alias("labels"),
        F.transform("e", lambda x: x["features"]).alias("x"))
