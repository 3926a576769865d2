"""Word vectors from which words stand near which, by a low-rank factorization.

Tokens within a few places of each other are counted, nearer ones more.  The matrix of
``log(1 + observed / expected)`` counts is symmetric and sparse.  Its strongest
directions are found by subspace iteration: a random matrix with one row per token is
multiplied by it a few times and made orthogonal in between.  Each token's row of the
last product, scaled to length one, is its vector.

Everything with a row per token or pair is a table.  The matrix is cut into square
blocks, so a task holds the vectors of two blocks of tokens at most, and only a square
of the vectors' width reaches the Spark driver.  Sums are taken over whole multiples of
a small fraction, which makes them exact in any order: the same files and seed give
equal vectors on every run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.functions import text as tx
from rankfold.operators.corpus import broadcast_if_small, build_vocab, clean_text
from rankfold.operators.ids import materialize
from rankfold.operators.mixtures import lower_inverse

#: Tokens in a block of the matrix, and pairs that a task multiplies at a time.
BLOCK = 4_096
PAIRS = 50_000

#: Entries of the matrix that a task holds at once, on average; a block with more is divided by its rows.
TASK_ENTRIES = 1_000_000

#: Sums are taken over multiples of these fractions.
STEP, SQUARE_STEP = 2.0 ** -26, 2.0 ** -16

VECTORS = "block int, vectors array<double>"


def nearby_tokens(files: DataFrame, window: int) -> DataFrame:
    """(left, right, weight): tokens up to ``window`` places apart in a file, in code-point order.

    Neighbours weigh ``window``, the farthest pairs 1.  Each occurrence also stands next to itself.
    """
    tokens = clean_text(files).select(F.transform(tx.word_tokens(F.col("text")), lambda t: F.lower(t)).alias("tokens"))

    def pair(at, gap):
        a, b = F.get("tokens", at), F.get("tokens", at + gap)
        return F.struct(F.least(a, b).alias("left"), F.greatest(a, b).alias("right"),
                        F.least(window + 1 - gap, F.lit(window)).alias("weight"), b.isNotNull().alias("inside"))

    places = F.sequence(F.lit(0), F.size("tokens") - 1)
    pairs = F.flatten(F.transform(places, lambda at: F.transform(F.sequence(F.lit(0), F.lit(window)), lambda gap: pair(at, gap))))
    return (tokens.filter(F.size("tokens") > 0).select(F.explode(pairs).alias("pair")).filter("pair.inside")
            .groupBy("pair.left", "pair.right").agg(F.sum("pair.weight").alias("weight")))


def association_matrix(pairs: DataFrame, vocab: DataFrame) -> DataFrame:
    """(row_block, block, row, col, value): the matrix over the tokens of ``vocab`` (token, id), cut into blocks."""
    ids = broadcast_if_small(vocab.select("token", "id"))
    known = materialize(
        pairs.join(ids.select(F.col("token").alias("left"), F.col("id").alias("row")), "left")
        .join(ids.select(F.col("token").alias("right"), F.col("id").alias("col")), "right").select("row", "col", "weight"), "word-pairs")
    both = known.unionByName(known.filter("row <> col").select(F.col("col").alias("row"), F.col("row").alias("col"), "weight"))
    totals = materialize(both.groupBy("row").agg(F.sum("weight").alias("total")), "word-totals")
    everything = totals.agg(F.sum("total")).first()[0] or 0
    sides = broadcast_if_small(totals)
    value = F.log1p(F.col("weight") * F.lit(float(everything)) / (F.col("total") * F.col("other")))
    return (both.join(sides, "row").join(sides.select(F.col("row").alias("col"), F.col("total").alias("other")), "col")
            .select(*[F.floor(F.col(c) / BLOCK).cast("int").alias(name) for c, name in (("row", "row_block"), ("col", "block"))],
                    (F.col("row") % BLOCK).cast("int").alias("row"), (F.col("col") % BLOCK).cast("int").alias("col"),
                    value.alias("value")))


def block_parts(matrix: DataFrame) -> DataFrame:
    """(row_block, block, parts): the blocks that have entries, and how many tasks share each."""
    return matrix.groupBy("row_block", "block").agg(F.ceil(F.count(F.lit(1)) / TASK_ENTRIES).cast("int").alias("parts"))


def block_product(width: int, mix: np.ndarray):
    """Multiplies whole rows of one block of the matrix with the vectors of its columns, which are turned by ``mix`` first."""
    def product(entries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not entries.num_rows:
            return pa.table({"id": pa.array([], pa.int64()), "vector": pa.array([], pa.list_(pa.float64()))})
        right = vectors["vectors"].combine_chunks().flatten().to_numpy().reshape(-1, width) @ mix
        row, col, value = (entries[name].to_numpy() for name in ("row", "col", "value"))
        order = np.lexsort((col, row))
        row, col, value = row[order], col[order], value[order]
        total = np.zeros((row[-1] + 1, width))
        for start in range(0, len(row), PAIRS):
            part = slice(start, start + PAIRS)
            own, first = np.unique(row[part], return_index=True)
            total[own] += np.add.reduceat(right[col[part]] * value[part, None], first)
        own = np.unique(row)
        found = np.round(total[own] / STEP)
        return pa.table({"id": own.astype(np.int64) + entries["row_block"][0].as_py() * BLOCK, "vector": pa.ListArray.from_arrays(
            np.arange(len(own) + 1, dtype=np.int32) * width, found.ravel())})

    return product


def packed(width: int):
    """All vectors of a block of tokens in one array, in order of their ids; zeros for tokens without any."""
    def pack(rows: pa.Table) -> pa.Table:
        ids, block = rows["id"].to_numpy() % BLOCK, rows["block"][0].as_py()
        vectors = np.zeros((ids.max() + 1, width))
        vectors[ids] = rows["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width) * STEP
        return pa.table({"block": pa.array([block], pa.int32()), "vectors": pa.array([vectors.ravel()], pa.list_(pa.float64()))})

    return pack


def turn_upright(blocks: DataFrame, width: int) -> np.ndarray:
    """The square matrix that makes the columns of the vectors in ``blocks`` orthogonal and of length one."""
    def squares(batches):
        for batch in batches:
            for vectors in batch["vectors"]:
                own = vectors.values.to_numpy().reshape(-1, width)
                yield pa.RecordBatch.from_arrays([pa.array([np.round(own.T @ own / SQUARE_STEP).ravel()])], ["square"])

    total = blocks.mapInArrow(squares, "square array<double>").agg(
        vector_to_array(Summarizer.sum(array_to_vector("square"))).alias("square")).first()["square"]
    square = np.array(total).reshape(width, width) * SQUARE_STEP
    # With fewer tokens than columns the columns can't all be independent; a small amount on the diagonal keeps it solvable.
    return lower_inverse(np.linalg.cholesky(square + np.eye(width) * (1e-10 * np.trace(square) + 1e-9))).T


def fit_word_vectors(files: DataFrame, dim: int = 100, min_count: int = 5, seed: int = 42, window: int = 5,
                     passes: int = 3) -> DataFrame:
    """(token, vector, count): a vector of length one for each lower-cased token seen at least ``min_count`` times."""
    spark = files.sparkSession
    vocab = materialize(build_vocab(files, min_count), "vector-vocabulary")
    tokens = vocab.count()
    if not tokens:
        return vocab.select("token", F.array().cast("array<double>").alias("vector"), "count")
    matrix = materialize(association_matrix(nearby_tokens(files, window), vocab), "word-associations")
    parts, keys = materialize(block_parts(matrix), "block-parts"), ["row_block", "block", "part"]
    matrix = matrix.join(parts, ["row_block", "block"]).withColumn("part", F.col("row") % F.col("parts")).drop("parts")
    blocks = -(-tokens // BLOCK)

    def random_vectors(batches):
        for batch in batches:
            for block in batch["id"].to_pylist():
                drawn = np.random.default_rng((seed, block)).normal(size=min(BLOCK, tokens - block * BLOCK) * dim)
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([drawn])], ["block", "vectors"])

    vectors, mix = materialize(spark.range(blocks).mapInArrow(random_vectors, VECTORS), "random-vectors"), np.eye(dim)
    for turn in range(passes):
        if turn:
            mix = turn_upright(vectors, dim)
        right = vectors.join(parts, "block").select(
            "row_block", "block", "vectors", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        products = matrix.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
            block_product(dim, mix), "id long, vector array<double>")
        sums = products.groupBy("id").agg(vector_to_array(Summarizer.sum(array_to_vector("vector"))).alias("vector"))
        if turn < passes - 1:
            vectors = materialize(sums.withColumn("block", F.floor(F.col("id") / BLOCK).cast("int")).groupBy("block").applyInArrow(
                packed(dim), VECTORS), "turned-vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    return vocab.join(sums, "id").withColumn("_rf_length", length).select(
        "token", F.transform("vector", lambda x: x / F.col("_rf_length")).alias("vector"), "count")
