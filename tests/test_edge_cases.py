"""Rows at the edges: texts that look like markers, blank last lines, long lists, models without usable examples."""

import pytest
from pyspark.sql import functions as F
from rankfold.operators.answer_lists import mask_padded_scores
from rankfold.operators.list_metrics import masked_auc
from rankfold.sources.tables import ANSWER_SCORES_SCHEMA, QA_LISTS_SCHEMA


@pytest.fixture(scope="module")
def long_list(spark):
    """One list of 60 examples; only the last one shares words with the query."""
    examples = [(f"1_{k}", "x", ["gato"] if k == 59 else ["nada"], int(k == 59)) for k in range(60)]
    return spark.createDataFrame([(1, (1, "gato", ["gato"]), examples)], QA_LISTS_SCHEMA)


def test_masking_and_auc_cover_all_examples_and_models(spark, long_list):
    scores = spark.createDataFrame([(1, 0, "a", 0.5, None), (1, 59, "a", -3.0, None), (1, 0, "b", None, None)], ANSWER_SCORES_SCHEMA)
    masked = mask_padded_scores(long_list, scores).where("model = 'a' and slot = 1").first()
    assert masked.masked_score == pytest.approx(-3.00001)
    found = {row.model: (row.auc, row.n_pos, row.n_neg) for row in masked_auc(long_list, scores).collect()}
    assert found == {"a": (0.0, 1, 1), "b": (None, 0, 0)}
