"""Exact duplicates, found through an extendible-hash index.

Every text has a 64-bit key.  The index says in which bucket a key lies: buckets
are ranges of keys, named by their leading bits.  One that would hold more texts
than it may is split by one more bit, as often as needed.  More bits can't part
texts with the same key, so a key with more texts than a bucket holds is divided
into pages.  The index lies in files of the shared folder and has no texts.

Texts whose key occurs once have no copy and stay where they are.  All others are
sent to the owner of their bucket, where those with the same key form a chain
that is compared byte by byte.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfold.llm.frames import BROADCAST_ROWS, small_side, unused_name, written

#: Bits by which the fullest part of the key space may be split beyond the average bucket.
EXTRA_BITS = 6


def split_buckets(keys: DataFrame, bucket_entries: int) -> tuple[DataFrame, int]:
    """The directory and its depth: ``cell`` (that many leading bits of a key) with its ``bucket`` and own ``depth``.

    ``keys`` has one row for each distinct ``key``, with its number of ``rows``.  A bucket's depth is the smallest at
    which it holds at most ``bucket_entries`` rows; a cell that is still too full at the last depth keeps that depth.
    """
    held = F.least("rows", F.lit(bucket_entries))
    total = keys.agg(F.sum(held)).first()[0] or 0
    deepest = max(0, math.ceil(math.log2(max(1, total / bucket_entries)))) + EXTRA_BITS
    cells = keys.groupBy(leading_bits(F.col("key"), deepest).alias("cell")).agg(F.sum(held).alias("n"))
    at_depth = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(deepest))).alias("depth")).withColumn(
        "prefix", F.expr(f"shiftrightunsigned(cell, {deepest} - depth)"))
    fits = (at_depth.groupBy("depth", "prefix").agg(F.sum("n").alias("n"))
            .where((F.col("n") <= bucket_entries) | (F.col("depth") == deepest)).select("depth", "prefix"))
    chosen = (at_depth.select("cell", "depth", "prefix").join(fits, ["depth", "prefix"])
              .groupBy("cell").agg(F.min("depth").alias("depth")))
    return chosen.select("cell", "depth", F.expr(
        f"shiftleft(shiftrightunsigned(cell, {deepest} - depth), {deepest} - depth)").alias("bucket")), deepest


def leading_bits(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


def build_index(texts: DataFrame, bucket_entries: int) -> DataFrame:
    """``bucket``, ``depth``, ``key``, its number of ``rows`` and of ``pages``, written in the order of keys."""
    keys = written(texts.groupBy("key").agg(F.count("*").alias("rows")), "text-keys")
    directory, deepest = split_buckets(keys, bucket_entries)
    entries = keys.withColumn("cell", leading_bits(F.col("key"), deepest)).join(directory, "cell")
    pages = F.ceil(F.col("rows") / bucket_entries).alias("pages")
    return written(entries.select("bucket", "depth", "key", "rows", pages).repartitionByRange("bucket", "key"), "text-index")


def compare_chains(located: DataFrame, text: Column, record_id: Column) -> DataFrame:
    """``row``, ``keep_id``, ``group_size`` and ``text_sha256`` for rows with their ``key``, ``bucket`` and ``pages``.

    A task owns whole buckets, or single pages of a key with very many rows.  What the pages of such a key found is
    added up by the SHA-256 of the text.
    """
    page = F.when(F.col("pages") > 1, F.pmod(F.xxhash64(record_id), F.col("pages"))).otherwise(0)
    owned = located.select("row", "key", "bucket", "pages", page.alias("page")).repartition("bucket", "page")
    equal = Window.partitionBy("bucket", "page", "key", text)
    compared = written(owned.select(
        "row", "key", "pages", "page", F.max(record_id).over(equal).alias("keep_id"),
        F.count("*").over(equal).alias("group_size"), F.sha2(text, 256).alias("text_sha256")), "compared-texts")
    paged = compared.where("pages > 1").select("key", "text_sha256", "page", "keep_id", "group_size").distinct()
    totals = written(paged.groupBy("key", "text_sha256").agg(
        F.max("keep_id").alias("last_id"), F.sum("group_size").alias("total")), "paged-texts")
    return compared.join(small_side(totals), ["key", "text_sha256"], "left").select(
        "row", F.coalesce("last_id", "keep_id").alias("keep_id"), F.coalesce("total", "group_size").alias("group_size"),
        "text_sha256")


def mark_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    result_column: str = "duplicate", bucket_entries: int = 20_000,
                    key: Column | None = None) -> DataFrame:
    """``docs`` with a struct ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` in ``result_column``.

    Of rows with equal texts the one with the largest id is kept.  A null text equals the empty text.  Rows that repeat
    both id and text cannot be told apart: each counts in ``group_size`` and all of them are kept or dropped together.
    Null ids lose against any other; a group of null ids only has a null ``keep_id`` and is kept.  An empty table gives
    an empty result.  A column of ``docs`` that has the name ``result_column`` is replaced.

    ``key`` replaces the 64-bit hash of the text; texts that share a key are still told apart.
    """
    columns = [c for c in docs.columns if c != result_column]
    hashed = F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))) if key is None else key
    own_key = unused_name(docs, "key")
    keyed = docs.select(*columns, hashed.cast("long").alias(own_key))
    rows = keyed.select(F.struct(*columns).alias("row"), F.col(own_key).alias("key"))
    repeated = build_index(rows.select("key"), bucket_entries).where("rows > 1").select("key", "bucket", "pages")
    if repeated.count() <= BROADCAST_ROWS:
        repeated = F.broadcast(repeated)
        single = keyed.join(repeated.withColumnRenamed("key", own_key), own_key, "left_anti")
        chained = rows.join(repeated, "key")
    else:  # written, so that whole documents are dealt by key only once
        located = written(rows.join(repeated, "key", "left"), "located-texts")
        single, chained = located.where("bucket is null").select("row.*"), located.where("bucket is not null")

    alone = single.select(*columns, F.struct(
        F.col(id_column).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
        F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256).alias("text_sha256")).alias(result_column))
    record_id = F.col("row").getField(id_column)
    copies = compare_chains(chained, F.coalesce(F.col("row").getField(text_column), F.lit("")), record_id)
    return alone.unionByName(copies.select("row.*", F.struct(
        "keep_id", "group_size", record_id.eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256").alias(result_column)))
