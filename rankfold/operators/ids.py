"""Dense ordered ids and ranks within groups, without a single-partition window.

A global ``row_number()`` with no partition key pulls every row into one task,
and ``monotonically_increasing_id`` leaves gaps.  Both helpers here sort with a
range-partitioned ``orderBy`` (so hot keys spread over many tasks), stamp each
row with its partition and position inside the partition, cut the lineage by
writing the stamped rows to the shared checkpoint folder, then add the number
of rows held by all earlier partitions.  Only one count per partition reaches
the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.session import scratch_path

_STAMP = "_rf_stamp"
_PART = "_rf_part"
_OFFSET = "_rf_offset"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _as_columns(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor re-reads the files instead of
    recomputing the plan, and later jobs see exactly the same rows.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def dense_index(df: DataFrame, order: Sequence[Column | str], name: str,
                start: int = 0) -> DataFrame:
    """Add ``name``: consecutive ids start, start+1, ... following ``order``.

    ``order`` must be a total order over the rows (make the last key unique),
    otherwise equal rows get ids in an arbitrary order.
    """
    spark = df.sparkSession
    stamped = df.orderBy(*_as_columns(order)).withColumn(
        _STAMP, F.monotonically_increasing_id())
    stamped = materialize(stamped, "dense-index")
    part = F.shiftright(F.col(_STAMP), _LOCAL_BITS)
    counts = (stamped.groupBy(part.alias(_PART)).count()
              .orderBy(_PART).collect())
    offsets, running = [], start
    for row in counts:
        offsets.append((row[_PART], running))
        running += row["count"]
    offset_df = spark.createDataFrame(offsets, f"{_PART} long, {_OFFSET} long")
    local = F.col(_STAMP).bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    # One row per partition: the offsets table is bounded by the partition count.
    return (stamped.withColumn(_PART, part)
            .join(F.broadcast(offset_df), _PART)
            .withColumn(name, F.col(_OFFSET) + local)
            .drop(_STAMP, _PART, _OFFSET))


LARGE_GROUP_ROWS = 2_000_000  # a group this large is ranked by the range sort, not one task


def _rank_by_window(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str,
                    size_name: str | None) -> DataFrame:
    from pyspark.sql.window import Window

    w = Window.partitionBy(*group)
    out = df.withColumn(name, F.row_number().over(w.orderBy(*_as_columns(order))).cast("int"))
    if size_name:
        out = out.withColumn(size_name, F.count(F.lit(1)).over(w))
    return out


def _rank_by_sort(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], name: str,
                  size_name: str | None) -> DataFrame:
    pos, start, end = "_rf_pos", "_rf_start", "_rf_end"
    indexed = dense_index(df, [*_as_columns(group), *_as_columns(order)], pos)
    bounds = indexed.groupBy(*group).agg(F.min(pos).alias(start), F.max(pos).alias(end))
    out = indexed.join(bounds, list(group)).withColumn(
        name, (F.col(pos) - F.col(start) + 1).cast("int"))
    if size_name:
        out = out.withColumn(size_name, F.col(end) - F.col(start) + 1)
    return out.drop(pos, start, end)


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                name: str, size_name: str | None = None,
                large_group_rows: int = LARGE_GROUP_ROWS) -> DataFrame:
    """Add ``name``: 1..n inside each group of non-null ``group`` keys, by ``order``.

    The same as ``row_number()`` over ``partitionBy(group).orderBy(order)``.
    Groups are counted first: groups up to ``large_group_rows`` rows are
    ranked by that window (one sort per group inside a task), and larger
    groups go through a range-partitioned sort with per-partition offsets,
    so a group holding a large share of the rows is split across tasks.
    ``size_name``, when given, also receives n, the size of the row's group.
    """
    df = df.filter(_all_not_null(group))
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rf_n"))
    big = sizes.filter(F.col("_rf_n") > large_group_rows).select(*group)
    n_big = big.count()
    if n_big == 0:
        return _rank_by_window(df, group, order, name, size_name)
    # At most rows / large_group_rows keys: a bounded set, broadcast after counting it.
    big = F.broadcast(big)
    small = _rank_by_window(df.join(big, list(group), "left_anti"), group, order, name, size_name)
    large = _rank_by_sort(df.join(big, list(group), "left_semi"), group, order, name, size_name)
    return small.unionByName(large)


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def running_total(df: DataFrame, order: Sequence[Column | str], values: Sequence[str],
                  prefix: str = "before_") -> DataFrame:
    """Add ``prefix + v`` for each value column: the sum of ``v`` over all rows
    strictly before this one in ``order`` (a total order).

    A distributed prefix sum: range-sort, stamp, cut the lineage, total each
    partition (one row per partition reaches the Spark driver), then add each
    partition's offset to a running sum inside the partition.
    """
    from pyspark.sql.window import Window

    spark = df.sparkSession
    stamped = df.orderBy(*_as_columns(order)).withColumn(
        _STAMP, F.monotonically_increasing_id())
    stamped = materialize(stamped, "running-total").withColumn(
        _PART, F.shiftright(F.col(_STAMP), _LOCAL_BITS))
    totals = (stamped.groupBy(_PART)
              .agg(*[F.sum(v).alias(v) for v in values])
              .orderBy(_PART).collect())
    running = {v: 0 for v in values}
    offsets = []
    for row in totals:
        offsets.append((row[_PART], *[running[v] for v in values]))
        for v in values:
            running[v] += row[v] or 0
    offset_cols = [f"_rf_off_{i}" for i in range(len(values))]
    schema = ", ".join([f"{_PART} long"] + [f"{c} double" for c in offset_cols])
    offset_df = spark.createDataFrame(
        [(o[0], *[float(x) for x in o[1:]]) for o in offsets], schema)
    # Each window partition is one range partition of the sort, so no group
    # is larger than a task's share of the sorted rows.
    w = Window.partitionBy(_PART).orderBy(_STAMP).rowsBetween(Window.unboundedPreceding, -1)
    out = stamped.join(F.broadcast(offset_df), _PART)
    for v, c in zip(values, offset_cols):
        out = out.withColumn(prefix + v, F.col(c) + F.coalesce(F.sum(v).over(w), F.lit(0)))
    return out.drop(_STAMP, _PART, *offset_cols)
