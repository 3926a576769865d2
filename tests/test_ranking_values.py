"""Values of the ranking jobs against plain Python over the same judgments."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from rankfold.plans import feedback_jobs, vector_jobs
from tests import brute


def plain_ndcg(true_ranks, ranks):
    """The project's NDCG: a ranking's numbers are the gains, the worst-voted document comes first."""
    n = len(ranks)
    dcg = sum(r / math.log2(n - t + 2) for t, r in zip(true_ranks, ranks))
    return 1.0 if n == 1 else dcg / sum(r / math.log2(p + 2) for p, r in enumerate(sorted(ranks, reverse=True)))


@pytest.fixture(scope="module")
def judged(spark, sf001):
    """The judgments of each query, by ``qid``."""
    queries = defaultdict(list)
    for row in feedback_jobs.feedback_judgments(spark, sf001).collect():
        queries[row.qid].append(row)
    return queries


def test_query_stats_and_split_means(spark, sf001, judged):
    stats = {row.qid: row for row in feedback_jobs.query_stats(spark, sf001).collect()}
    assert {qid: (row.n_docs, row.vote_total) for qid, row in stats.items()} == {
        qid: (len(rows), sum(r.vote_sum for r in rows)) for qid, rows in judged.items()}
    by_split = defaultdict(list)
    for qid, rows in judged.items():
        ordered = sorted(rows, key=lambda r: (r.similarity is None, -(r.similarity or 0), r.pair_id))
        by_split[stats[qid].split].append(plain_ndcg([r.true_rank for r in ordered], range(1, len(rows) + 1)))
    found = {row.split: row for row in feedback_jobs.mean_ndcg_by_split(spark, sf001).collect()}
    assert found.keys() == by_split.keys()
    for split, values in by_split.items():
        assert found[split].n_queries == len(values)
        assert found[split].mean_ndcg == pytest.approx(round(100 * math.fsum(values) / len(values), 1))
    counts = {row.split: row.n_rows for row in feedback_jobs.split_counts(spark, sf001).collect()}
    assert counts == Counter(stats[qid].split for qid, rows in judged.items() for _ in rows)


def test_pair_features_equal_plain_ones(spark, sf001, judged):
    vocab, width = brute.vocab_of(sf001)
    clusters = {row.text: list(row.top_clusters) for row in vector_jobs.text_top_clusters(spark, sf001).collect()}
    rows = {(row.qid, row.pair_id): row for row in vector_jobs.pair_feature_matrix(spark, sf001).collect()}
    known = [row for own in judged.values() for row in own if row.similarity is not None]
    assert rows.keys() == {(row.qid, row.pair_id) for row in known}
    for row in known[::7]:
        q, d = (brute.text_vector(text, vocab, width)[0] for text in (row.query_text, row.doc_text))
        found = rows[row.qid, row.pair_id]
        plain = np.concatenate([clusters[row.query_text], clusters[row.doc_text], q, d, q - d,
                                [row.similarity, np.linalg.norm(q - d)]])
        np.testing.assert_allclose(found.features[:-5], plain, atol=1e-9)
        np.testing.assert_allclose((q - d)[np.array(found.features[-5:], int)], np.sort(q - d)[::-1][:5], atol=1e-12)
        assert found.label == row.true_rank


def test_top_clusters_of_texts_are_the_likeliest(spark, sf001):
    vocab, width = brute.vocab_of(sf001)
    mixture = brute.table(sf001, "mixture_params")
    parts = [(c, math.log(w), np.array(m), np.linalg.inv(np.stack(v)), np.linalg.slogdet(np.stack(v))[1])
             for c, w, m, v in zip(mixture["cluster"], mixture["weight"], mixture["mean"], mixture["cov"])]
    for row in vector_jobs.text_top_clusters(spark, sf001).limit(50).collect():
        x = brute.text_vector(row.text, vocab, width)[0]
        score = {c: w - 0.5 * (size + (x - m) @ inverse @ (x - m)) for c, w, m, inverse, size in parts}
        assert list(row.top_clusters) == sorted(score, key=lambda c: (-score[c], -c))[:11]
