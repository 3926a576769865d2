"""Jobs that give texts and judged pairs word-vector features.

Text vectors are computed once per distinct text and joined to pairs and
judgments; mixture scores are computed once per distinct vector.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankfold.functions import vectors as vx
from rankfold.operators import mixtures as mx
from rankfold.operators import text_vectors as tv
from rankfold.operators.judgments import build_judgments, judged_rows
from rankfold.operators.vector_search import approximate_top_k, exact_top_k
from rankfold.sources.tables import read_table

N_CLUSTERS_KEPT = 11
N_TOP_DIMS = 5


def _feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_feedback")


def _word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_vectors")


def feedback_text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(text, vector, n_known) for every distinct query and document text of the log."""
    return tv.text_vectors(tv.feedback_texts(_feedback(spark, data_dir)), _word_vectors(spark, data_dir))


def text_mean_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct feedback text with the mean of its known word vectors."""
    return feedback_text_vectors(spark, data_dir)


def pair_text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judged pairs (pair_id) with the vectors of their texts, q and d."""
    rows = judged_rows(_feedback(spark, data_dir))
    vectors = tv.vectors_by_key(tv.feedback_texts(rows), _word_vectors(spark, data_dir))
    return tv.attach_vectors(tv.judged_pairs(rows), vectors)


def w2v_pair_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine of query and document vectors for every judged pair."""
    return pair_text_vectors(spark, data_dir).select("pair_id", vx.cosine("q", "d").alias("cosine"))


def euclidean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distance between query and document vectors of every judged pair."""
    return pair_text_vectors(spark, data_dir).select("pair_id", vx.euclidean("q", "d").alias("distance"))


def text_vector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the mean vector of each query's documents moves from one week of feedback to the next.

    A week (from Monday) counts if one of its documents has a known word; each distinct text weighs the same.  Every
    counting week but a query's first is compared with the one before, however long ago.
    """
    log = judged_rows(_feedback(spark, data_dir)).filter(F.col("created_at").isNotNull())
    rows = log.select("rater", "query_text", F.to_date(F.date_trunc("week", "created_at")).alias("week_start"),
                      tv.text_key(F.col("doc_text")).alias("key")).distinct()
    vectors = tv.vectors_by_key(log.select(F.col("doc_text").alias("text")), _word_vectors(spark, data_dir), known_only=True)
    query = ["rater", "query_text"]
    weeks = (rows.join(vectors, "key").groupBy(*query, "week_start")
             .agg(vector_to_array(Summarizer.mean(array_to_vector("vector"))).alias("vector")))
    by_week = Window.partitionBy(*query).orderBy("week_start")
    moved = weeks.select(*query, "week_start", "vector", F.lag("week_start").over(by_week).alias("prev_week_start"),
                         F.lag("vector").over(by_week).alias("prev_vector")).filter(F.col("prev_week_start").isNotNull())
    distance = vx.euclidean("vector", "prev_vector")
    return moved.select(*query, "week_start", "prev_week_start",
                        F.when(distance < 1e-9, F.lit(0.0)).otherwise(distance).alias("drift"))


def manhattan_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manhattan distance between query and document vectors of every judged pair."""
    return pair_text_vectors(spark, data_dir).select("pair_id", vx.manhattan("q", "d").alias("distance"))


def top_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five dimensions where the query vector most exceeds the document vector."""
    return pair_text_vectors(spark, data_dir).select(
        "pair_id", vx.top_indices(vx.diff("q", "d"), N_TOP_DIMS).alias("top_dims"))


def cluster_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixture posteriors of every word vector."""
    return mx.cluster_posteriors(_word_vectors(spark, data_dir), "token",
                                 read_table(spark, data_dir, "mixture_params"))


def top_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven likeliest mixture components of every word vector."""
    return mx.top_clusters(_word_vectors(spark, data_dir), "token",
                           read_table(spark, data_dir, "mixture_params"), k=N_CLUSTERS_KEPT)


def text_top_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven likeliest mixture components of every distinct feedback text."""
    return mx.top_clusters(feedback_text_vectors(spark, data_dir), "text",
                           read_table(spark, data_dir, "mixture_params"), k=N_CLUSTERS_KEPT)


def text_features(texts: DataFrame, word_vectors: DataFrame, mixture: DataFrame) -> DataFrame:
    """(key, vector, clusters) for distinct texts: mean vector and its top clusters."""
    return mx.with_top_clusters(tv.vectors_by_key(texts, word_vectors), mixture, F.col("vector"), N_CLUSTERS_KEPT, "clusters")


def pair_features(pairs: DataFrame, features: DataFrame) -> DataFrame:
    """``pairs`` (query_key, doc_key, similarity, ...) without the keys of their texts, and the ranker's ``features`` of each.

    Features, in order: 11 query clusters, 11 document clusters, query
    vector, document vector, their difference, similarity, Euclidean
    distance and the 5 top dimensions of the difference.
    """
    dbl = "array<double>"
    diff = vx.diff("q", "d")
    combined = F.concat(
        F.col("q_clusters").cast(dbl), F.col("d_clusters").cast(dbl),
        F.col("q"), F.col("d"), diff,
        F.array(F.col("similarity"), vx.euclidean("q", "d")),
        vx.top_indices(diff, N_TOP_DIMS).cast(dbl))
    return tv.attach_vectors(pairs, features).select(
        *[c for c in pairs.columns if c not in ("query_key", "doc_key")], combined.alias("features"))


def feature_rows(judgments: DataFrame, features: DataFrame, fill_similarity: float | None = None,
                 carried: Sequence[str] = ()) -> DataFrame:
    """(qid, pair_id, features, label, *carried): the pointwise ranker's input rows, for judgments with the keys of their texts.

    Judgments with a missing similarity give no row, unless ``fill_similarity`` stands in.  ``carried`` are further
    columns of ``judgments``, so that the wide rows need not be shuffled to get them later.
    """
    if fill_similarity is not None:
        judgments = judgments.withColumn("similarity", F.coalesce("similarity", F.lit(float(fill_similarity))))
    rows = judgments.filter(F.col("similarity").isNotNull()).select(
        "qid", "pair_id", "query_key", "doc_key", "similarity", F.col("true_rank").cast("int").alias("label"),
        *carried)
    return pair_features(rows, features).select("qid", "pair_id", "features", "label", *carried)


def pair_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 329-wide feature row and rank label of every judgment."""
    judgments = build_judgments(_feedback(spark, data_dir), texts=False, keys=True)
    features = text_features(tv.feedback_texts(judged_rows(_feedback(spark, data_dir))), _word_vectors(spark, data_dir),
                             read_table(spark, data_dir, "mixture_params"))
    return feature_rows(judgments, features)


def _search_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    feedback = _feedback(spark, data_dir)
    vectors = tv.text_vectors(tv.feedback_texts(feedback), _word_vectors(spark, data_dir))
    nonzero = vectors.filter(~vx.is_zero("vector"))
    queries = nonzero.join(feedback.select(F.col("query_text").alias("text")).distinct(), "text", "left_semi")
    docs = nonzero.join(feedback.select(F.col("doc_text").alias("text")).distinct(), "text", "left_semi")
    return queries, docs


def vector_search_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every query text, the ``k`` documents of the log with the highest cosine (exact)."""
    queries, docs = _search_sides(spark, data_dir)
    return exact_top_k(queries, docs, k).select(
        F.col("query").alias("query_text"), "hit_rank", F.col("doc").alias("doc_text"), "cosine")


def approx_vector_search(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest documents per query text from a clustered (inverted-file) index."""
    queries, docs = _search_sides(spark, data_dir)
    return approximate_top_k(queries, docs, k).select(
        F.col("query").alias("query_text"), "hit_rank", F.col("doc").alias("doc_text"), "cosine")
