"""Short codes for vectors: one small codebook for each part of a vector.

Components become integers and vectors are cut into equal parts.  A part is
replaced by the number of its nearest codebook entry.  Codebooks start from the
vectors with the smallest ids and are refined in rounds; a round is one pass over
the data in which each task returns only sums for every entry.

The nearest entry is found by equal-average search.  Entries are sorted by the sum
of their components.  For a part with the sum ``s``, entries are tried outward from
``s``; one with the sum ``t`` is at least ``(s - t)^2 / width`` away, so the search
ends when that strictly exceeds the best distance.  All distances are integers.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nearest_entries(entries: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest row of ``entries`` for each row of ``points``, the lowest of equally near ones, and its
    squared distance."""
    width, last = entries.shape[1], len(entries) - 1
    order = np.argsort(entries.sum(1), kind="stable")
    sums, own = entries.sum(1)[order], points.sum(1)
    above = np.searchsorted(sums, own)
    below = above - 1
    best, found = np.full(len(points), 2 ** 62 // width), np.zeros(len(points), np.int64)
    far, live = 2 ** 31, np.arange(len(points))
    while live.size:
        down, up = below[live], above[live]
        gap_down = np.where(down >= 0, own[live] - sums[np.maximum(down, 0)], far)
        gap_up = np.where(up <= last, sums[np.minimum(up, last)] - own[live], far)
        gap = np.minimum(gap_down, gap_up)
        open_ = (gap < far) & (gap ** 2 <= best[live] * width)
        live, lower = live[open_], (gap_down <= gap_up)[open_]
        entry = order[np.where(lower, down[open_], up[open_])]
        distance = ((points[live] - entries[entry]) ** 2).sum(1)
        better = (distance < best[live]) | (distance == best[live]) & (entry < found[live])
        best[live[better]], found[live[better]] = distance[better], entry[better]
        below[live[lower]] -= 1
        above[live[~lower]] += 1
    return found, best


@dataclass
class VectorCodes:
    """Codebooks, ``books[part, entry, position]``, and the scale that turns components into their integers."""

    books: np.ndarray
    scale: int

    def integers(self, vectors: pa.Array) -> np.ndarray:
        """``vectors`` without null ones, as rows of integers."""
        parts, _, width = self.books.shape
        most = math.isqrt(2 ** 60 // (parts * width * width))  # keeps all sums of squares within 64 bits
        values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * self.scale)
        return np.clip(values, -most, most).astype(np.int64).reshape(-1, parts, width)

    def usable(self, vector: Column) -> Column:
        """``vector`` where it can be coded, otherwise null."""
        parts, _, width = self.books.shape
        return F.when((F.size(vector) == parts * width) & all_finite(vector), vector)

    def encode(self, vector: Column) -> Column:
        """A struct of ``entries``, the entry number for each part, and ``error``, the squared distance from the vector;
        null for a vector that is null, holds null or non-finite components, or has another length."""
        def code(vectors: pa.Array) -> pa.Array:
            points, known = self.integers(vectors), vectors.is_valid().to_numpy(zero_copy_only=False)
            found = [nearest_entries(book, points[:, part]) for part, book in enumerate(self.books)] if len(points) else []
            at = np.cumsum(known) - 1
            entries = np.stack([entry for entry, _ in found], 1)[at] if found else np.zeros((len(at), len(self.books)), int)
            errors = sum(distance for _, distance in found)[at] if found else np.zeros(len(at), int)
            lists = pa.ListArray.from_arrays(
                np.arange(0, entries.size + 1, len(self.books), dtype=np.int32), entries.ravel().astype(np.int32))
            return pa.StructArray.from_arrays([lists, pa.array(errors, pa.int64())], ["entries", "error"], mask=pa.array(~known))

        return F.arrow_udf(code, "entries array<int>, error bigint")(self.usable(vector))

    def digest(self) -> str:
        """SHA-256 of all components by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.books.ravel().tolist())).encode()).hexdigest()


def all_finite(vector: Column) -> Column:
    """Whether ``vector`` has neither null nor non-finite components (NaN is above all numbers for Spark)."""
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def entry_sums(codes: VectorCodes):
    """Per task: how many parts each entry is nearest to, and their summed components at every position."""
    def sums(batches):
        parts, entries, width = codes.books.shape
        counts, totals = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            points = codes.integers(batch.column(0))
            for part, book in enumerate(codes.books):
                found, _ = nearest_entries(book, points[:, part])
                counts[part] += np.bincount(found, minlength=entries)
                for entry in np.unique(found):
                    totals[part, entry] += points[found == entry, part].sum(0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(totals.size)), pa.array(np.repeat(counts.ravel(), width)), pa.array(totals.ravel())],
            ["place", "n", "total"])

    return sums


def fit_codes(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", parts: int = 8,
              entries: int = 16, rounds: int = 6, scale: int = 4096) -> VectorCodes:
    """Codebooks fitted to all vectors of ``rows``.

    Each component ``x`` counts as ``floor(scale * x)``.  Vectors are cut into ``parts`` equal parts, and the codebook of
    a part starts as that part of the ``entries`` vectors with the smallest ids (null ids last, then by vector).  In each
    of ``rounds`` passes every entry becomes the mean, rounded down, of the parts nearest to it; one that is nearest to
    none stays.

    Null vectors and those with null or non-finite components take no part, nor do those of another length than the
    vector with the smallest id.  Components too large for sums of squares in 64 bits (for 64 of them and the default
    scale, beyond 11,000) count as the largest possible.  Without any vector the codebooks are empty.
    """
    vector = F.col(vector_column)
    whole = rows.where(all_finite(vector) & (F.size(vector) > 0))
    order = [F.col(id_column).asc_nulls_last(), vector]
    first = whole.orderBy(*order).select(F.size(vector).alias("width")).first()
    if first is None:
        return VectorCodes(np.zeros((parts, 0, 1), np.int64), scale)
    if first.width % parts:
        raise ValueError(f"vectors of {first.width} components can't be cut into {parts} equal parts")
    whole = whole.where(F.size(vector) == first.width)
    codes = VectorCodes(np.zeros((parts, 1, first.width // parts), np.int64), scale)
    start = [row[0] for row in whole.orderBy(*order).select(vector).limit(entries).collect()]
    codes.books = codes.integers(pa.array(start, pa.list_(pa.float64()))).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        sums = whole.select(vector).mapInArrow(entry_sums(codes), "place long, n long, total long").groupBy("place").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")).where("n > 0").toPandas()  # as many rows as components
        books = codes.books.copy()
        books.ravel()[sums["place"]] = sums["total"] // sums["n"]
        if np.array_equal(books, codes.books):  # further rounds would change nothing
            break
        codes = VectorCodes(books, scale)
    return codes
