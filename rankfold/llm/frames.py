"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.session import scratch_path
from rankfold.sources.tables import read_table

#: Rows of at most three numbers that may be broadcast: about 100 MB as a hash table.
BROADCAST_ROWS = 1_000_000

#: Texts handed to Python at a time by operators that go through them one by one.
TEXT_BATCH = 1_000

#: One or more characters other than a space and the controls 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared scratch folder, so that later steps read it instead of computing it again."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it as long as ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, a written table of a few numbers a row, marked for broadcast if its row count allows that."""
    return F.broadcast(df) if df.count() <= rows else df


def set_batch_rows(spark: SparkSession, rows: int) -> None:
    """Sets how many rows the session hands to Python at a time; fewer of long texts, so that they fit beside the caches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
