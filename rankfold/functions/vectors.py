"""Column expressions over dense vectors held as ``ARRAY<DOUBLE>``.

Everything here is a built-in higher-order array function, so it runs inside
the JVM on each row without a Python worker.  Vectors of one expression must
have the same length; ``zip_with`` pads a shorter one with nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def diff(a: Column | str, b: Column | str) -> Column:
    """Element-wise a - b."""
    return F.zip_with(_c(a), _c(b), lambda x, y: x - y)


def dot(a: Column | str, b: Column | str) -> Column:
    return _sum(F.zip_with(_c(a), _c(b), lambda x, y: x * y))


def norm(a: Column | str) -> Column:
    """Euclidean length."""
    return F.sqrt(_sum(F.transform(_c(a), lambda x: x * x)))


def euclidean(a: Column | str, b: Column | str) -> Column:
    return F.sqrt(_sum(F.zip_with(_c(a), _c(b), lambda x, y: (x - y) * (x - y))))


def manhattan(a: Column | str, b: Column | str) -> Column:
    return _sum(F.zip_with(_c(a), _c(b), lambda x, y: F.abs(x - y)))


def is_zero(a: Column | str) -> Column:
    """True when every entry is 0 (an empty vector counts as zero)."""
    return F.forall(_c(a), lambda x: x == 0.0)


def cosine(a: Column | str, b: Column | str) -> Column:
    """(a . b) / (|a| |b|); null when either vector is all zeros."""
    return F.when(is_zero(a) | is_zero(b), F.lit(None).cast("double")) \
        .otherwise(dot(a, b) / (norm(a) * norm(b)))


def top_indices(values: Column | str, k: int) -> Column:
    """0-based indices of the ``k`` largest entries, largest first.

    Equal values put the higher index first: (value, index) pairs are sorted
    descending as structs, which compares value, then index.
    """
    pairs = F.transform(_c(values), lambda v, i: F.struct(v.alias("v"), i.alias("i")))
    ordered = F.sort_array(pairs, asc=False)
    return F.transform(F.slice(ordered, 1, k), lambda p: p["i"].cast("int"))


def zeros(width: int) -> Column:
    return F.array_repeat(F.lit(0.0), width)
