"""Source mixing and nearest vectors against plain versions on small rows."""

from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from rankfold.llm.nearest_vectors import top_k_products
from rankfold.llm.source_mixing import mix_sources, route, share_out


def test_targets_are_shared_by_weight_up_to_a_limit():
    assert share_out([100, 100, 10], [5, 2, 1], Fraction(315), 2) == [Fraction(200), Fraction(95), Fraction(20)]
    assert share_out([], [], Fraction(0), 2) == []


def test_flow_prefers_fresh_words_and_moves_shared_ones():
    # The first pattern belongs to both sources and has to leave the first source to the second pattern.
    assert route([((0, 1), 10), ((0,), 10)], [10, 10], 2) == [10, 10]
    assert route([((0,), 10), ((0, 1), 10)], [25, 0], 2) == [15, 10]


def test_mix_meets_targets(spark):
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 3)).alias("source"),
        (F.col("id") % 7).alias("words"), F.lit(1).alias("size"))
    rows, again = (mix_sources(d, F.array("source"), F.col("words")).orderBy("doc_id").collect()
                   for d in (docs, docs.repartition(5)))
    assert len(rows) == 3000 and rows == again
    for source in ("s1", "s2", None):
        own = [row for row in rows if row.source == source]
        target = own[0].mix.memberships[0].target
        assert abs(sum(row.mix.copies * row.words for row in own) - target) <= 6 and max(r.mix.copies for r in own) <= 2


def test_nearest_vectors_equal_full_search(spark):
    random = np.random.default_rng(6)
    vectors = [list(map(float, v)) for v in random.normal(0, 0.3, (300, 8))]
    vectors[20:60] = [vectors[20]] * 40  # ties
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    rows = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<float>").withColumn("cell", F.lit(1))
    found = {}
    for row in top_k_products(rows, F.col("vec_id") % 10 == 0, pivots=20).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    whole = np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(int)
    expected = {q: [(k, int(whole[q] @ whole[k])) for k in sorted(
        (k for k in range(300) if k != q), key=lambda k: (-(whole[q] @ whole[k]), k))[:5]] for q in range(0, 300, 10)}
    assert found == expected
    few = top_k_products(rows.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert len(few) == 2 and top_k_products(rows.where("false"), F.lit(True)).isEmpty()
