"""How far raters agree on which of two documents answers a search better."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.operators.ids import materialize


def _pairs_in_order(cells: str, same: bool) -> Column:
    """Pairs of documents that both raters order, the same way or the opposite, from counts by both totals."""
    def against(one: Column) -> Column:
        return F.aggregate(cells, F.lit(0).cast("bigint"), lambda n, other: n + F.when(
            (one["a"] > other["a"]) & ((one["b"] > other["b"]) if same else (one["b"] < other["b"])),
            one["n"] * other["n"]).otherwise(F.lit(0).cast("bigint")))

    return F.aggregate(cells, F.lit(0).cast("bigint"), lambda n, one: n + against(one))


def shared_judgments(judgments: DataFrame) -> DataFrame:
    """Judgments of documents that several raters judged for a search, with the cheaper way to compare them.

    ``by_documents`` holds for searches with fewer pairs of documents within a rater than pairs of raters within a
    document.
    """
    raters = judgments.groupBy("query_key", "doc_key").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(judgments.join(raters.select("query_key", "doc_key"), ["query_key", "doc_key"]), "shared-judgments")

    def pairs(within: str, name: str) -> DataFrame:
        sizes = shared.groupBy("query_key", within).agg(F.count("*").cast("double").alias("n"))
        return sizes.groupBy("query_key").agg(F.sum(F.col("n") * F.col("n")).alias(name))

    ways = pairs("rater", "of_documents").join(pairs("doc_key", "of_raters"), "query_key").select(
        "query_key", (F.col("of_documents") < F.col("of_raters")).alias("by_documents"))
    return materialize(shared.join(ways, "query_key"), "compared-judgments")


def compare_raters(judgments: DataFrame) -> DataFrame:
    """(rater, agree, disagree) from every two raters of a document, counted by their totals before documents meet."""
    one, other = (judgments.select("query_key", "doc_key", F.col("rater").alias(f"{side}_rater"),
                                   F.col("vote_sum").alias(side)) for side in ("a", "b"))
    both = one.join(other, ["query_key", "doc_key"]).filter("a_rater < b_rater")
    cells = (both.groupBy("a_rater", "b_rater", "query_key", "a", "b").agg(F.count("*").alias("n"))
             .groupBy("a_rater", "b_rater", "query_key").agg(F.collect_list(F.struct("a", "b", "n")).alias("cells")))
    return cells.select(F.explode(F.array("a_rater", "b_rater")).alias("rater"),
                        _pairs_in_order("cells", True).alias("agree"), _pairs_in_order("cells", False).alias("disagree"))


def compare_documents(judgments: DataFrame) -> DataFrame:
    """(rater, agree, disagree) from every two documents of a rater, by how many raters order them either way."""
    one, other = (judgments.select("query_key", "rater", F.col("doc_key").alias(f"{side}_doc"),
                                   F.col("vote_sum").alias(side)) for side in ("a", "b"))
    ordered = materialize(one.join(other, ["query_key", "rater"]).filter("a_doc < b_doc and a <> b").select(
        "query_key", "a_doc", "b_doc", "rater", F.expr("a > b").alias("first")), "ordered-documents")
    ways = ordered.groupBy("query_key", "a_doc", "b_doc").agg(
        F.count_if("first").alias("firsts"), F.count_if(~F.col("first")).alias("seconds"))
    return ordered.join(ways, ["query_key", "a_doc", "b_doc"]).select(
        "rater", (F.when(F.col("first"), F.col("firsts")).otherwise(F.col("seconds")) - 1).alias("agree"),
        F.when(F.col("first"), F.col("seconds")).otherwise(F.col("firsts")).alias("disagree"))


def rater_agreement(judgments: DataFrame) -> DataFrame:
    """(rater, n_agree, n_disagree, agreement) from ``judgments`` (rater, query_key, doc_key, vote_sum).

    Two raters are compared on every two documents that both judged for the same search and gave different totals.
    A document with very many raters is costly to compare by raters, and a rater with very many documents by documents,
    so each search takes the way with fewer pairs.  The result is the same either way.
    """
    shared = shared_judgments(judgments)
    counts = compare_raters(shared.where("not by_documents")).unionByName(compare_documents(shared.where("by_documents")))
    totals = counts.groupBy("rater").agg(F.sum("agree").alias("n_agree"), F.sum("disagree").alias("n_disagree"))
    zero = F.lit(0).cast("bigint")
    raters = judgments.select("rater").distinct().join(totals, "rater", "left").select(
        "rater", F.coalesce("n_agree", zero).alias("n_agree"), F.coalesce("n_disagree", zero).alias("n_disagree"))
    compared = F.col("n_agree") + F.col("n_disagree")
    return raters.withColumn("agreement", F.when(compared > 0, F.col("n_agree") / compared))
