"""Mean word vectors under a model that is too large to be sent to every task."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from rankfold.operators import text_vectors as tv
from rankfold.plans import vector_jobs as vj


@pytest.fixture
def large(monkeypatch):
    monkeypatch.setattr(tv, "MAX_BROADCAST_VALUES", 0)
    monkeypatch.setattr(tv, "SHARE_TOKENS", 500)


def test_shares_count_every_occurrence_once(spark):
    texts = spark.createDataFrame([(1, ["a", "b", "a", None]), (2, ["x"]), (3, []), (4, None), (5, ["b"])], "id long, tokens array<string>")
    words = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [4.0, -1.0]), ("c", [9.0, 9.0])], "token string, vector array<float>")
    found = {r.id: (r.vector, r.n_known) for r in tv.means_by_share(texts, ["id"], F.col("tokens"), words).collect()}
    assert found == {1: ([2.0, 1.0], 3), 5: ([4.0, -1.0], 1)}


def test_text_vectors_do_not_depend_on_the_size_of_the_model(spark, odd, request):
    small = {r.text: r for r in vj.text_mean_vectors(spark, odd).collect()}
    request.getfixturevalue("large")
    found = {r.text: r for r in vj.text_mean_vectors(spark, odd).collect()}
    assert found.keys() == small.keys()
    for text, row in found.items():
        assert row.n_known == small[text].n_known
        np.testing.assert_allclose(row.vector, small[text].vector, atol=1e-12)
