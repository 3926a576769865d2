import pytest
from pyspark.sql import functions as F

from rankfold.operators.ids import dense_index, rank_within


@pytest.fixture(scope="module")
def skewed(spark):
    # One group holds two thirds of the rows; ties on score are broken by id.
    rows = [(0 if i % 3 else i % 7 + 1, i, float(i % 5)) for i in range(3000)]
    return spark.createDataFrame(rows, "g long, id long, score double").repartition(6)


def _ranks(df, **kw):
    ranked = rank_within(df, ["g"], [F.col("score").desc(), F.col("id").asc()], "r", size_name="n", **kw)
    return {row.id: (row.r, row.n) for row in ranked.collect()}


def test_large_group_path_matches_window(spark, skewed):
    by_window = _ranks(skewed)
    by_sort = _ranks(skewed, large_group_rows=100)
    assert by_window == by_sort
    expected = {}
    for g in {r.g for r in skewed.select("g").distinct().collect()}:
        members = sorted(((-r.score, r.id) for r in skewed.filter(F.col("g") == g).collect()))
        for pos, (_, i) in enumerate(members, start=1):
            expected[i] = (pos, len(members))
    assert by_window == expected


def test_dense_index_is_consecutive(spark, skewed):
    ids = sorted(r.k for r in dense_index(skewed, [F.col("score"), F.col("id")], "k", start=5).collect())
    assert ids == list(range(5, 5 + 3000))
