"""Nest the judgments file into one list per query id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_lists(judgments: DataFrame) -> DataFrame:
    """One row per QID: its query text and every (rank, document) entry in rank order.

    Entries are ordered by RANK ascending, missing ranks last, then document
    text (missing texts last); repeated rows stay as separate entries and no list is cut.  The
    query is the text of the QID's row with the smallest known RANK.
    """
    entry = F.struct(
        F.col("RANK").isNull().alias("no_rank"),
        F.col("RANK").alias("rank"),
        F.col("D_EVENTO").isNull().alias("no_document"),
        F.col("D_EVENTO").alias("document"),
        F.col("TEXTO_COMPARACION").alias("query"))
    grouped = judgments.groupBy(F.col("QID").alias("qid")).agg(
        F.array_sort(F.collect_list(entry)).alias("_rf_entries"))
    return grouped.select(
        "qid",
        F.col("_rf_entries")[0]["query"].alias("query"),
        F.transform("_rf_entries", lambda e: F.struct(e["rank"].alias("rank"),
                                                      e["document"].alias("document"))).alias("entries"),
        F.size("_rf_entries").cast("int").alias("n_entries"))
