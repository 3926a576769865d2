"""Token lists to vocabulary ids, and mean embeddings over those ids.

Two unknown-token rules are in use:

* ``bucket``: ids start at 1 (word_index + 1) and unknown tokens get 0, a
  slot shared by all unknown tokens that takes part in the mean;
* ``drop``: ids are word_index and unknown tokens get -1, left out of the
  mean.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.operators.corpus import broadcast_if_small

VARIANTS = {"bucket": (1, 0), "drop": (0, -1)}  # variant: (id offset, unknown id)


def lookup_ids(df: DataFrame, key: str, tokens: str, vocab: DataFrame, variant: str) -> DataFrame:
    """(key, ids): each token's id in order, repeats kept; null tokens give null ids.

    ``vocab`` has (token, word_index); tokens match exactly.
    """
    offset, unknown = VARIANTS[variant]
    rows = df.select(key, F.posexplode(tokens).alias("pos", "token"))
    side = broadcast_if_small(vocab.select("token", F.col("word_index").cast("bigint").alias("word_index")))
    ids = (rows.join(side, "token", "left")
           .select(key, "pos", F.coalesce(F.col("word_index") + offset, F.lit(unknown).cast("bigint")).alias("id")))
    gathered = (ids.groupBy(key)
                .agg(F.array_sort(F.collect_list(F.struct("pos", "id"))).alias("_rf_p"))
                .select(key, F.transform("_rf_p", lambda p: p["id"]).alias("_rf_ids")))
    empty = F.array().cast("array<bigint>")
    return (df.select(key, tokens).join(gathered, key, "left")
            .select(key, F.when(F.col(tokens).isNull(), F.lit(None).cast("array<bigint>"))
                    .otherwise(F.coalesce("_rf_ids", empty)).alias("ids")))


def formula_embeddings(ids: DataFrame, width: int = 20) -> DataFrame:
    """(id, vector): the stand-in table E[id][d] = ((id * 31 + d * 17) mod 101 - 50) / 100."""
    return ids.select("id", F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda d: (F.pmod(F.col("id") * 31 + d * 17, F.lit(101)) - 50).cast("double") / 100.0).alias("vector"))


def mean_embedding(df: DataFrame, key: str, ids: str, table: DataFrame, width: int,
                   skip_negative: bool = False) -> DataFrame:
    """(key, embedding): the mean table vector over a row's ids; zeros when none count.

    With ``skip_negative`` ids below 0 (the ``drop`` rule's unknown) are left
    out.  The mean is a JVM aggregate with partial sums per task.
    """
    rows = df.select(key, F.explode(ids).alias("id"))
    if skip_negative:
        rows = rows.filter(F.col("id") >= 0)
    side = broadcast_if_small(table.select("id", F.col("vector").cast("array<double>").alias("vector")))
    means = (rows.join(side, "id")
             .groupBy(key).agg(Summarizer.mean(array_to_vector("vector")).alias("_rf_m"))
             .select(key, vector_to_array("_rf_m").alias("_rf_m")))
    zeros = F.array_repeat(F.lit(0.0), width)
    return (df.select(key).join(means, key, "left")
            .select(key, F.coalesce("_rf_m", zeros).alias("embedding")))
