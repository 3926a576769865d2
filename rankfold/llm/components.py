"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.llm.frames import written


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for the nodes of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger neighbours to its smallest neighbour, then
    every node hands its smaller neighbours to the smallest of them.  Both keep the components and turn each into a
    star around its smallest node.  Only minima are grouped by node, so a node with many links does no harm.
    """
    ordered = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .distinct(), "links")
    state = None
    while state != (state := ordered.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()):
        both = ordered.unionByName(ordered.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        ordered = written(
            larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.withColumnRenamed("least", "b")).distinct(), "links")
    return ordered.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        ordered.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
