import pytest

from rankfold.plans import list_jobs as lj
from rankfold.plans import list_sql as sql
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job,query", [
    ("padded_lists", sql.PADDED_LISTS_SQL),
    ("mask_padded_scores", sql.MASK_PADDED_SCORES_SQL),
    ("lists_sorted_by_score", sql.LISTS_SORTED_BY_SCORE_SQL),
    ("top_answers", sql.TOP_ANSWERS_SQL),
    ("prediction_dense_rank", sql.PREDICTION_DENSE_RANK_SQL),
    ("ndcg_at_k", sql.NDCG_AT_K_SQL),
    ("ranker_comparison", sql.RANKER_COMPARISON_SQL),
    ("approx_ndcg_loss", sql.APPROX_NDCG_LOSS_SQL),
    ("masked_auc", sql.MASKED_AUC_SQL),
    ("group_lists", sql.GROUP_LISTS_SQL),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_reference_sql(spark, request, folder, job, query):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(lj, job)(spark, data_dir), data_dir, query)
