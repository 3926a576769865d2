"""Train / validation / test assignment of whole queries, or of whole searches.

The split of a query depends only on a fixed seed and the query's own key
(rater and query text), never on ids or row order, so adding rows to the log
never moves a query to another split.  Two cuts, as in the ranking job: 80%
of queries go to exploration and 20% to test; exploration splits 80/20 into
train and valid, which gives 64/16/20 overall.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.functions.text import SPACE
from rankfold.operators.ids import materialize

DEFAULT_SEED = 20220201
SHARES = {"train": 0.64, "valid": 0.16, "test": 0.20}

#: A search with more than this share of all queries is placed by its size; there can be 10,000 of them at most.
LARGE_SEARCH = 1e-4

_BUCKETS = 1_000_003  # prime modulus for mapping a 64-bit hash to [0, 1)


def _uniform(seed: int, cols: list[str]) -> Column:
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(_BUCKETS)).cast("double") / _BUCKETS


def split_column(key_cols: list[str], seed: int = DEFAULT_SEED, p_explore: float = 0.8,
                 p_train: float = 0.8) -> Column:
    """'train', 'valid' or 'test' for the row's key, from two seeded hash draws."""
    explore = _uniform(seed, key_cols) < p_explore
    train = _uniform(seed + 1, key_cols) < p_train
    return (F.when(~explore, F.lit("test"))
            .when(train, F.lit("train"))
            .otherwise(F.lit("valid")))


def search_key(text: Column) -> Column:
    """128 bits that are equal for texts which make the same search.

    They stand for all characters of ``text`` but white space, sorted and without regard to case.  So neither the order
    of words nor the way a text is cut into them matters.  At worst two searches that are anagrams share a key.
    """
    letters = F.array_join(F.array_sort(F.split(F.upper(F.lower(F.regexp_replace(text, f"[{SPACE}]+", ""))), "")), "")
    return F.struct(F.xxhash64(letters).alias("a"), F.xxhash64(F.lit(1), letters).alias("b"))


def search_splits(queries: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """(search, split): one split for each value of ``search`` in ``queries``, which has one row for each query.

    Small searches go by a seeded hash, so they keep their split as data grows.  Large ones, whose hash could upset the
    shares, go one by one, the largest first, to the split that lacks most queries.  The shares of queries come to 64%,
    16% and 20% as closely as the largest searches allow.
    """
    spark = queries.sparkSession
    sizes = materialize(queries.groupBy("search").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "split", split_column(["search"], seed)), "search-sizes")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    large = F.col("n") > total * LARGE_SEARCH
    lacking = {split: share * total for split, share in SHARES.items()}
    for row in sizes.where(~large).groupBy("split").agg(F.sum("n").alias("n")).collect():
        lacking[row.split] -= row.n
    placed = []
    for row in sizes.where(large).select("search", "n").orderBy(F.desc("n"), "search").collect():
        split = max(lacking, key=lacking.get)
        lacking[split] -= row.n
        placed.append((row.search, split))
    own = spark.createDataFrame(placed, sizes.select("search", "split").schema)
    return sizes.where(~large).select("search", "split").unionByName(own)
