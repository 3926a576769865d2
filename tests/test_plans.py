"""Plan shape checks: no row-at-a-time Python UDFs, no window over a whole unbounded table."""

import re

import pytest

from rankfold.operators import corpus, text_vectors
from rankfold.plans import corpus_jobs, feedback_jobs, list_jobs, text_jobs, vector_jobs

JOBS = [
    feedback_jobs.baseline_ndcg_report, feedback_jobs.feedback_judgments, feedback_jobs.query_stats,
    feedback_jobs.query_vote_totals, feedback_jobs.feedback_rows_page, list_jobs.ndcg_at_k,
    list_jobs.masked_auc, list_jobs.top_answers, list_jobs.group_lists, list_jobs.approx_ndcg_loss,
    corpus_jobs.corpus_word_tokens, corpus_jobs.stopword_removal, corpus_jobs.approx_token_frequencies,
    text_jobs.wordpiece_tokens, text_jobs.token_id_lookup, vector_jobs.text_mean_vectors,
    vector_jobs.euclidean_distance, vector_jobs.text_top_clusters,
]
# Windows without a partition key are allowed only above a row limit (a page or a top-k list).
LIMITED = {"feedback_rows_page"}


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_shape(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    # The first item of a window spec is a partition key unless it is already an ordering or the frame.
    firsts = re.findall(r"windowspecdefinition\(([^,]+)", plan)
    unpartitioned = [f for f in firsts if re.search(r" (ASC|DESC)\b|^specifiedwindowframe", f)]
    if job.__name__ not in LIMITED:
        assert not unpartitioned
    else:
        assert unpartitioned
        assert "TakeOrderedAndProject" in plan or "GlobalLimit" in plan


def test_large_vocabularies_are_shuffled_with_the_same_result(spark, sf001, monkeypatch):
    def results():
        vectors = {row.text: row.vector for row in vector_jobs.text_mean_vectors(spark, sf001).collect()}
        kept = sorted(tuple(row) for row in corpus_jobs.stopword_removal(spark, sf001).collect())
        return vectors, kept

    vectors, kept = results()
    monkeypatch.setattr(text_vectors, "MAX_BROADCAST_VALUES", 0)
    monkeypatch.setattr(corpus.broadcast_if_small, "__defaults__", (0,))
    again, kept_again = results()
    assert kept_again == kept and again.keys() == vectors.keys()
    assert all(again[text] == pytest.approx(vectors[text], abs=1e-9) for text in vectors)
