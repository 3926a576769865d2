"""How many different tokens each folder of a corpus has, without reading old files again.

Each file is summed up once, by its number of tokens and a theta sketch of the set of
them.  Sketches of any files can be merged, so the figures of every folder come from the
stored summaries.  A sketch keeps the smallest hashes of the tokens: up to 2^14
different tokens it is exact, beyond that its error is under 1% in two of three cases.
The order in which files arrive or are merged makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.operators.corpus import token_rows

#: Base-2 logarithm of the number of hashes in a sketch.
SKETCH_SIZE = 14

SUMMARIES = "path string, n_tokens bigint, tokens binary"


def read_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """All summaries stored in ``folder``; none if it is new."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], SUMMARIES)
    return spark.read.schema(SUMMARIES).parquet(folder)


def add_summaries(files: DataFrame, folder: str) -> DataFrame:
    """Sums up the files (path, text) that ``folder`` lacks, and returns all summaries.

    A file is known by its path; a changed file needs a new one.
    """
    spark = files.sparkSession
    new = files.select("path").distinct().join(read_summaries(spark, folder).select("path"), "path", "left_anti")
    if not new.isEmpty():  # otherwise no text is read
        fresh = files.join(new, "path")
        tokens = token_rows(fresh).groupBy("path").agg(
            F.count(F.lit(1)).alias("n_tokens"), F.theta_sketch_agg("token", SKETCH_SIZE).alias("tokens"))
        fresh.select("path").join(tokens, "path", "left").select(
            "path", F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"), "tokens").write.mode("append").parquet(folder)
    return read_summaries(spark, folder)


def folder_sizes(summaries: DataFrame) -> DataFrame:
    """(folder, n_files, n_tokens, n_distinct) for every folder at any depth, and for the whole corpus under an empty name."""
    parts = F.split("path", "/")
    depths = F.sequence(F.lit(0), F.size(parts) - 1)
    folders = F.array_distinct(F.transform(depths, lambda depth: F.array_join(F.slice(parts, 1, depth), "/")))
    return summaries.select(F.explode(folders).alias("folder"), "n_tokens", "tokens").groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_tokens").alias("n_tokens"),
        F.theta_union_agg("tokens", SKETCH_SIZE).alias("tokens")).select(
        "folder", "n_files", "n_tokens", F.coalesce(F.theta_sketch_estimate("tokens"), F.lit(0)).cast("bigint").alias("n_distinct"))
