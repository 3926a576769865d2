"""From a search-feedback log to ranked relevance judgments.

One judgment is one (rater, query text, document text).  The steps, in order:

1. ignore rows whose vote is 0 or whose rater, query text or document text is
   missing (null votes stay: they count as rows that add nothing);
2. ``pair_id`` numbers (query text, document text) pairs 0, 1, ... by the
   smallest ``row_id`` of the pair;
3. ``qid`` numbers (rater, query text) groups 1, 2, ... by the group's
   smallest ``pair_id``, then rater;
4. ``vote_sum`` totals the non-null votes of a judgment (0 if none), and the
   judgment's earliest row (by ``created_at``, missing times last, then
   ``row_id``) supplies ``doc_id`` and ``similarity``;
5. ``true_rank`` numbers each query's judgments 1..n by ``vote_sum``
   descending, then ``pair_id``.

Texts compare exactly, so documents with equal text merge even when their
codes differ.  Everything is aggregation, joins and range sorts: no step
gathers a whole query or the whole log into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.operators.ids import dense_index, materialize, rank_within
from rankfold.operators.splits import split_column
from rankfold.operators.text_vectors import text_key

JUDGMENT_COLUMNS = ["qid", "pair_id", "rater", "query_text", "doc_text", "doc_id",
                    "similarity", "vote_sum", "true_rank"]


def has_judgment_keys(df: DataFrame) -> Column:
    """True when a feedback row has the three keys a judgment needs."""
    return (F.col("rater").isNotNull() & F.col("query_text").isNotNull()
            & F.col("doc_text").isNotNull())


def drop_zero_votes(df: DataFrame, enabled: bool = True) -> DataFrame:
    """Keep rows whose vote is not 0; negative and missing votes stay."""
    if not enabled:
        return df
    return df.filter(~F.col("vote").eqNullSafe(F.lit(0)))


def judged_rows(feedback: DataFrame) -> DataFrame:
    """Feedback rows that take part in judgments."""
    return drop_zero_votes(feedback).filter(has_judgment_keys(feedback))


def collapse_votes(rows: DataFrame) -> DataFrame:
    """One row per rater, query text and document text, with vote total and earliest row.

    ``query_key`` and ``doc_key`` stand for the texts.  A plain aggregate, so Spark
    combines each task's rows before the shuffle and a judgment voted many times
    costs one shuffled row per task.
    """
    keyed = rows.select("rater", text_key(F.col("query_text")).alias("query_key"), text_key(F.col("doc_text")).alias("doc_key"),
                        "vote", "created_at", "row_id", "doc_id", "similarity")
    earliest = F.min(F.struct(
        F.col("created_at").isNull().alias("late"),
        F.col("created_at").alias("created_at"),
        F.col("row_id").alias("row_id"),
        F.col("doc_id").alias("doc_id"),
        F.col("similarity").alias("similarity"),
    ))
    return (keyed.groupBy("rater", "query_key", "doc_key")
            .agg(F.coalesce(F.sum(F.col("vote").cast("bigint")), F.lit(0)).cast("bigint").alias("vote_sum"),
                 F.min("row_id").alias("first_row"),
                 earliest.alias("earliest"))
            .select("rater", "query_key", "doc_key", "vote_sum", "first_row",
                    F.col("earliest.doc_id").alias("doc_id"),
                    F.col("earliest.similarity").alias("similarity")))


def keyed_texts(rows: DataFrame, text: str, key: str) -> DataFrame:
    """(key, text): the different values of column ``text``, each with the key that stands for it."""
    return rows.select(text).distinct().select(text_key(F.col(text)).alias(key), text)


def number_pairs(votes: DataFrame) -> DataFrame:
    """Add ``pair_id``: pairs numbered 0, 1, ... by their smallest row_id."""
    pairs = votes.groupBy("query_key", "doc_key").agg(F.min("first_row").alias("_rf_pf"))
    ids = dense_index(pairs, ["_rf_pf"], "pair_id", start=0).drop("_rf_pf")
    return votes.join(ids, ["query_key", "doc_key"])


def numbered_queries(votes: DataFrame) -> DataFrame:
    """(rater, query_key, qid): queries numbered 1, 2, ... by smallest pair_id, then rater.

    (smallest pair_id, rater) is unique per query: one rater's queries own
    disjoint pairs.
    """
    queries = votes.groupBy("rater", "query_key").agg(F.min("pair_id").alias("_rf_gf"))
    return dense_index(queries, ["_rf_gf", "rater"], "qid", start=1).drop("_rf_gf")


def rank_by_votes(judgments: DataFrame, size_name: str | None = None) -> DataFrame:
    """Add ``true_rank``: 1..n per qid by vote_sum descending, then pair_id."""
    return rank_within(judgments, ["qid"], [F.col("vote_sum").desc(), F.col("pair_id").asc()],
                       "true_rank", size_name=size_name)


def rank_by_similarity(judgments: DataFrame, tie_break: str = "pair_id",
                       name: str = "baseline_rank") -> DataFrame:
    """Add the baseline rank: 1..n per qid by similarity descending (missing last)."""
    return rank_within(judgments, ["qid"],
                       [F.col("similarity").desc_nulls_last(), F.col(tie_break).asc()], name)


def build_judgments(feedback: DataFrame, size_name: str | None = None, texts: bool = True,
                    with_split: bool = False, query_columns: dict[str, Column] | None = None, keys: bool = False,
                    only: Column | None = None) -> DataFrame:
    """The judgments table, one row per (qid, pair_id), columns ``JUDGMENT_COLUMNS``.

    Ids and ranks are computed on numbers and keys.  Long texts repeat in many
    judgments, so only their different values are shuffled: ``query_text`` is joined
    to the queries, and ``doc_text`` to the ranked judgments at the end.  Both are left
    out when ``texts`` is false; ``keys`` then gives ``query_key`` and ``doc_key``, which stand for them.  ``with_split`` adds the query's ``split``, hashed from
    rater and query text.  ``query_columns`` are further columns, computed from
    ``rater`` and ``query_text`` once for each query.  ``only``, a condition on ``qid``, gives the judgments of some queries;
    the others are numbered like them, but not ranked, and their texts stay where they are.
    """
    rows = judged_rows(feedback)
    own = ({"split": split_column(["rater", "query_text"])} if with_split else {}) | (query_columns or {})
    votes = number_pairs(materialize(collapse_votes(rows), "collapsed-votes"))
    queries = numbered_queries(votes)
    if only is not None:
        queries = queries.filter(only)
    if texts or own:
        queries = queries.join(keyed_texts(rows, "query_text", "query_key"), "query_key").select(
            "rater", "query_key", "qid", *["query_text"] * texts, *[column.alias(name) for name, column in own.items()])
    needed = ["doc_key"] if texts else ["query_key", "doc_key"] if keys else []
    numbered = votes.join(queries, ["rater", "query_key"]).drop("first_row", *{"query_key", "doc_key"}.difference(needed))
    ranked = rank_by_votes(materialize(numbered, "numbered-judgments"), size_name=size_name)
    extra = ([size_name] if size_name else []) + [*own]
    if not texts:
        return ranked.select("qid", "pair_id", "rater", "doc_id", "similarity", "vote_sum", "true_rank", *needed, *extra)
    if only is not None:
        rows = rows.withColumn("doc_key", text_key(F.col("doc_text"))).join(ranked.select("doc_key"), "doc_key", "left_semi")
    return ranked.join(keyed_texts(rows, "doc_text", "doc_key"), "doc_key").select(*JUDGMENT_COLUMNS, *extra)
