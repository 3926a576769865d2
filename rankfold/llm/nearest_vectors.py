"""Exact k nearest vectors by inner product, as a join over Voronoi cells.

Every vector belongs to the cell of its nearest pivot.  A cell's summary (its
radius) bounds the score of all its members: for query ``q``, pivot ``p`` and
radius ``r`` no member scores above ``q.p + |q| r``.  The pivots are rows of the
table themselves, so a query's k-th best pivot already is a score it is sure to
reach.  Queries go only to cells whose bound reaches that score.  Cells and the
queries for a cell are dealt into blocks, so a large cell is spread over tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from rankfold.llm.frames import written

#: Most pivots; their vectors are broadcast.
PIVOTS = 256

#: Vectors and queries that meet in one task.
DATA_BLOCK = 16_384
QUERY_BLOCK = 2_048

#: Inner products up to this size are exact in double precision.
EXACT = 2.0 ** 53


def scaled_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` (components as ``floor(scale * x)``) of rows whose vector is whole and finite."""
    vector = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return rows.select(F.col(id_column).alias("id"), vector.alias("vector")).where(
        F.col("vector").isNotNull() & F.col("id").isNotNull() & sound).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))


def products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Inner products of all pairs of rows, as whole numbers."""
    if (np.abs(queries).max(initial=0) * np.abs(data).max(initial=0) * queries.shape[1]) < EXACT:
        return (queries @ data.T).astype(np.int64)
    return np.array([[sum(int(a) * int(b) for a, b in zip(q, x)) for x in data] for q in queries], object)


def best_in_block(k: int):
    """For blocks of data and queries: each query's ``k`` best vectors of the block, its own row left out."""
    def search(data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if data.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        data = data.sort_values("id")
        ids, vectors = data["id"].to_numpy(), np.stack(data["vector"])
        found = []
        for at in range(0, len(queries), 256):
            part = queries.iloc[at:at + 256]
            scores = products(np.stack(part["vector"]), vectors)
            for query_id, own in zip(part["id"], scores):
                if len(own) > k + 1:  # the (k+1)-th best score; all that reach it stay for now, ties in order of id
                    near = np.flatnonzero(own >= np.partition(own, len(own) - k - 1)[len(own) - k - 1])
                else:
                    near = np.arange(len(own))
                near = near[ids[near] != query_id]
                near = near[np.argsort(-own[near], kind="stable")][:k]
                found.append(pd.DataFrame({"query_id": query_id, "id": ids[near], "score": own[near]}))
        return pd.concat(found)

    return search


def top_k_products(rows: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
                   vector_column: str = "embedding", scale: int = 256, pivots: int = PIVOTS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the neighbour's id in ``id_column``, and ``score``.

    The score is the inner product of the vectors with components ``floor(scale * x)``.  Each row for which ``is_query``
    holds is searched among all rows with another id; equal scores rank by smaller id.  Rows whose id or vector is null,
    or whose vector has a null or non-finite component or another length than most pivots, take no part.  Of rows that
    repeat an id, one is used.  A query with fewer than ``k`` others gets them all.
    """
    spark = rows.sparkSession
    data = scaled_vectors(rows, id_column, vector_column, scale)
    asked = rows.where(is_query).select(F.col(id_column).alias("id")).distinct().withColumn("is_query", F.lit(True))
    data = data.groupBy("id").agg(F.min("vector").alias("vector")).join(asked, "id", "left")
    data = written(data.withColumn("is_query", F.coalesce("is_query", F.lit(False))), "vectors")

    chosen = data.orderBy(F.xxhash64("id"), "id").limit(pivots).select("id", "vector").toPandas()
    kind = data.schema["id"].dataType.simpleString()
    if chosen.empty:
        return spark.createDataFrame([], f"query_id {kind}, rank int, {id_column} {kind}, score long")
    width = int(chosen["vector"].map(len).mode()[0])
    chosen = chosen[chosen["vector"].map(len) == width]
    pivot_ids, centres = chosen["id"].to_numpy(), np.stack(chosen["vector"])
    data = data.where(F.size("vector") == width)

    def assign(batches):
        for batch in batches:
            vectors = np.stack(batch["vector"])
            apart = (centres ** 2).sum(1) - 2 * vectors @ centres.T
            cells = apart.argmin(1)
            yield batch.assign(cell=cells, distance=np.sqrt(((vectors - centres[cells]) ** 2).sum(1)))

    celled = written(data.mapInPandas(assign, f"id {kind}, vector array<double>, is_query boolean, cell int, "
                                              "distance double"), "voronoi-cells")
    queries = celled.where("is_query")
    summary = celled.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).toPandas()
    cells, radii = summary["cell"].to_numpy(), summary["radius"].to_numpy()

    def replicate(batches):
        for batch in batches:
            vectors = np.stack(batch["vector"])
            scores = vectors @ centres.T
            others = np.where(pivot_ids[None, :] == batch["id"].to_numpy()[:, None], -np.inf, scores)
            sure = np.sort(others, axis=1)[:, -k] if others.shape[1] >= k else np.full(len(vectors), -np.inf)
            most = scores[:, cells] + np.linalg.norm(vectors, axis=1)[:, None] * radii[None, :]
            slack = 1e-6 * (1 + np.abs(most))  # for rounding; a cell too many does no harm
            at, needed = np.nonzero(most + slack >= sure[:, None])
            yield pd.DataFrame({"id": batch["id"].to_numpy()[at], "vector": list(vectors[at]), "cell": cells[needed]})

    needed = queries.select("id", "vector").mapInPandas(replicate, f"id {kind}, vector array<double>, cell int")
    asked_of = queries.count()
    blocks = spark.createDataFrame(
        [(int(cell), math.ceil(n / DATA_BLOCK), math.ceil(asked_of / QUERY_BLOCK)) for cell, n in zip(cells, summary["n"])],
        "cell int, data_blocks int, query_blocks int")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one of its own side's blocks, once for every block of the other side."""
        return side.join(F.broadcast(blocks), "cell").select(
            "cell", "id", "vector", F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    keys = ["cell", "data_blocks", "query_blocks"]
    found = (dealt(celled, "data_blocks", "query_blocks").groupBy(*keys)
             .cogroup(dealt(needed, "query_blocks", "data_blocks").groupBy(*keys))
             .applyInPandas(lambda left, right: best_in_block(k)(left, right), f"query_id {kind}, id {kind}, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_column), "score")
