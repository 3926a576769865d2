"""An index for finding rows whose text contains a string, anywhere and exactly.

Each distinct text is listed under every run of three characters in it.  A text that
contains a string contains all runs of the string, so only texts that are listed under
all of them are read and tested.  The folder of an index holds

* ``grams``: for each run of characters, in order, the numbers of its texts by page;
* ``texts`` and ``rows``: the texts, and the rows that have them, stored by page, so that
  a search reads only pages with texts that are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.operators.corpus import broadcast_if_small
from rankfold.operators.ids import materialize
from rankfold.operators.text_vectors import text_key

GRAM = 3

#: Texts in a page on average, and the greatest number of pages, which are folders.
PAGE_TEXTS, MAX_PAGES = 1_000, 10_000


def build_index(rows: DataFrame, text: str, folder: str) -> None:
    """Writes the index of column ``text`` to ``folder``, a new one; ``rows`` keep their other columns.  Null texts are left out."""
    known = rows.filter(F.col(text).isNotNull())
    distinct = materialize(known.select(F.col(text).alias("text")).distinct().select(
        "text", F.monotonically_increasing_id().alias("text_no")), "indexed-texts")
    pages = min(MAX_PAGES, 1 + distinct.count() // PAGE_TEXTS)
    page = F.pmod(F.xxhash64("text_no"), F.lit(pages)).cast("int").alias("page")
    distinct.select("text_no", "text", page).repartition(pages, "page").write.partitionBy("page").parquet(f"{folder}/texts")

    numbers = distinct.select(text_key(F.col("text")).alias("_rf_key"), "text_no", page)
    known.withColumn("_rf_key", text_key(F.col(text))).drop(text).join(numbers, "_rf_key").drop("_rf_key").repartition(
        pages, "page").write.partitionBy("page").parquet(f"{folder}/rows")

    places = F.when(F.size("chars") >= GRAM, F.sequence(F.lit(0), F.size("chars") - GRAM)).otherwise(F.array())
    grams = F.array_distinct(F.transform(places, lambda at: F.concat(*[F.get("chars", at + k) for k in range(GRAM)])))
    listed = distinct.select("text_no", page, F.split("text", "").alias("chars")).select("text_no", "page", F.explode(grams).alias("gram"))
    (listed.groupBy("gram", "page").agg(F.collect_list("text_no").alias("texts"))
     .repartitionByRange("gram", "page").sortWithinPartitions("gram", "page").write.parquet(f"{folder}/grams"))


def candidates(spark: SparkSession, folder: str, needle: str) -> DataFrame | None:
    """(page, text_no) of the texts that have every run of characters in ``needle``; None if it is too short to have one."""
    grams = sorted({needle[k:k + GRAM] for k in range(len(needle) - GRAM + 1)})
    if not grams:
        return None
    listed = spark.read.parquet(f"{folder}/grams").filter(F.col("gram").isin(grams))
    return listed.select("page", F.explode("texts").alias("text_no")).groupBy("page", "text_no").count().filter(
        F.col("count") == len(grams)).select("page", "text_no")


def find_rows(spark: SparkSession, folder: str, needle: str) -> DataFrame:
    """The indexed rows, without their text, whose text contains ``needle`` (case-sensitive)."""
    texts, rows = spark.read.parquet(f"{folder}/texts"), spark.read.parquet(f"{folder}/rows")
    found = candidates(spark, folder, needle)
    if found is not None:
        found = materialize(found, "search-candidates")
        pages = [row.page for row in found.select("page").distinct().collect()]
        texts, rows = texts.filter(F.col("page").isin(pages)), rows.filter(F.col("page").isin(pages))
        texts = texts.join(broadcast_if_small(found), ["page", "text_no"], "left_semi")
    matches = texts.filter(F.col("text").contains(needle)).select("page", "text_no")
    return rows.join(matches, ["page", "text_no"]).drop("page", "text_no")
