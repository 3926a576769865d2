import math
from datetime import timedelta

import numpy as np
import pytest

from rankfold.functions import vectors as vx
from rankfold.plans import vector_jobs as vj
from tests import brute


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def expected_pairs(folder):
    vocab, width = brute.vocab_of(folder)
    pairs = brute.judged_pairs(folder)
    out = {}
    for pid, q, d in zip(pairs["pair_id"], pairs["query_text"], pairs["doc_text"]):
        out[int(pid)] = (brute.text_vector(q, vocab, width)[0], brute.text_vector(d, vocab, width)[0])
    return out


def test_text_mean_vectors(spark, folder):
    vocab, width = brute.vocab_of(folder)
    fb = brute.table(folder, "search_feedback")
    texts = set(fb["query_text"].dropna()) | set(fb["doc_text"].dropna())
    got = {r.text: (r.vector, r.n_known) for r in vj.text_mean_vectors(spark, folder).collect()}
    assert set(got) == texts
    for text in texts:
        vec, n = brute.text_vector(text, vocab, width)
        assert got[text][1] == n
        np.testing.assert_allclose(got[text][0], vec, atol=1e-9)


def test_pair_measures(spark, folder, expected_pairs):
    cos = {r.pair_id: r.cosine for r in vj.w2v_pair_similarity(spark, folder).collect()}
    l2 = {r.pair_id: r.distance for r in vj.euclidean_distance(spark, folder).collect()}
    l1 = {r.pair_id: r.distance for r in vj.manhattan_distance(spark, folder).collect()}
    dims = {r.pair_id: r.top_dims for r in vj.top_dimensions(spark, folder).collect()}
    assert set(cos) == set(l2) == set(l1) == set(dims) == set(expected_pairs)
    for pid, (q, d) in expected_pairs.items():
        want = brute.cosine(q, d)
        assert (cos[pid] is None) == (want is None)
        if want is not None:
            assert math.isclose(cos[pid], want, abs_tol=1e-9)
        assert math.isclose(l2[pid], float(np.linalg.norm(q - d)), abs_tol=1e-9)
        assert math.isclose(l1[pid], float(np.abs(q - d).sum()), abs_tol=1e-9)
        diff = q - d
        # Equal entries can be ordered either way when they differ in the last bit.
        assert sorted(diff[dims[pid]], reverse=True) == pytest.approx(
            [diff[i] for i in brute.top_indices(diff, 5)], abs=1e-12)


def test_top_indices_ties_go_to_higher_index(spark):
    df = spark.createDataFrame([([0.5, -2.0, 0.5, 3.0],)], "v array<double>")
    assert df.select(vx.top_indices("v", 3).alias("t")).first().t == [3, 2, 0]


def test_cluster_posteriors_and_top_clusters(spark, sf001):
    mix = brute.table(sf001, "mixture_params").sort_values("cluster")
    wv = brute.table(sf001, "word_vectors")
    x = np.stack([np.asarray(v, dtype=np.float64) for v in wv["vector"]])
    scores = np.empty((len(x), len(mix)))
    for j, (w, m, c) in enumerate(zip(mix["weight"], mix["mean"], mix["cov"])):
        cov = np.stack([np.asarray(r) for r in c])
        diff = x - np.asarray(m)
        sign, logdet = np.linalg.slogdet(cov)
        maha = np.einsum("ij,ij->i", diff @ np.linalg.pinv(cov), diff)
        scores[:, j] = math.log(w) - 0.5 * (logdet + maha)
    post = np.exp(scores - scores.max(axis=1, keepdims=True))
    post /= post.sum(axis=1, keepdims=True)
    want_post = dict(zip(wv["token"], post))
    want_top = {t: sorted(range(len(mix)), key=lambda k: (-s[k], -k))[:11] for t, s in zip(wv["token"], scores)}
    got_post = {r.token: r.posteriors for r in vj.cluster_posteriors(spark, sf001).collect()}
    got_top = {r.token: r.top_clusters for r in vj.top_clusters(spark, sf001).collect()}
    assert set(got_post) == set(want_post) == set(got_top)
    for t in want_post:
        np.testing.assert_allclose(got_post[t], want_post[t], atol=1e-9)
        assert got_top[t] == want_top[t]


def test_pair_feature_matrix_width_and_labels(spark, sf001):
    rows = vj.pair_feature_matrix(spark, sf001).collect()
    assert rows
    assert {len(r.features) for r in rows} == {329}
    assert all(r.label >= 1 for r in rows)
    assert len({(r.qid, r.pair_id) for r in rows}) == len(rows)


def _exact_search(folder, k=10):
    vocab, width = brute.vocab_of(folder)
    fb = brute.table(folder, "search_feedback")
    vec = {t: brute.text_vector(t, vocab, width)[0]
           for t in set(fb["query_text"].dropna()) | set(fb["doc_text"].dropna())}
    docs = sorted(t for t in set(fb["doc_text"].dropna()) if vec[t].any())
    out = {}
    for q in set(fb["query_text"].dropna()):
        if not vec[q].any():
            continue
        scored = sorted(((-brute.cosine(vec[q], vec[d]), d) for d in docs))
        out[q] = [(d, -s) for s, d in scored[:k]]
    return out


def test_vector_search_top_k_matches_brute_force(spark, folder):
    want = _exact_search(folder)
    got = {}
    for r in vj.vector_search_top_k(spark, folder).collect():
        got.setdefault(r.query_text, []).append((r.hit_rank, r.doc_text, r.cosine))
    assert set(got) == set(want)
    for q, hits in got.items():
        hits.sort()
        assert [h[0] for h in hits] == list(range(1, len(want[q]) + 1))
        for (_, doc, c), (wdoc, wc) in zip(hits, want[q]):
            assert math.isclose(c, wc, abs_tol=1e-9)
            assert doc == wdoc or math.isclose(c, wc, abs_tol=1e-12)


def test_approx_vector_search_recall(spark, folder):
    want = _exact_search(folder)
    got = {}
    for r in vj.approx_vector_search(spark, folder).collect():
        got.setdefault(r.query_text, []).append((r.hit_rank, r.doc_text, r.cosine))
    assert set(got) == set(want)
    recalls = []
    for q, hits in got.items():
        hits.sort()
        assert len(hits) == len(want[q])
        kth = want[q][-1][1]
        exact_docs = {d for d, _ in want[q]}
        found = sum(1 for _, d, c in hits if d in exact_docs or c >= kth - 1e-12)
        recalls.append(found / len(want[q]))
    assert np.mean(recalls) >= 0.9


def test_text_vector_drift_equals_plain_means(spark, odd):
    """Every query and week of the odd rows, with text vectors taken as given."""
    vectors = {r.text: np.array(r.vector) for r in vj.text_mean_vectors(spark, odd).collect() if r.n_known}
    texts = {}
    for r in spark.read.parquet(f"{odd}/search_feedback.parquet").collect():
        if r.vote != 0 and None not in (r.rater, r.query_text, r.doc_text, r.created_at) and r.doc_text in vectors:
            day = r.created_at.date()
            texts.setdefault((r.rater, r.query_text), {}).setdefault(day - timedelta(days=day.weekday()), set()).add(r.doc_text)
    expected = {}
    for query, weeks in texts.items():
        means = {week: np.mean([vectors[t] for t in own], axis=0) for week, own in weeks.items()}
        for before, week in zip(sorted(means), sorted(means)[1:]):
            expected[(*query, week)] = (before, np.linalg.norm(means[week] - means[before]))
    found = {(r.rater, r.query_text, r.week_start): r for r in vj.text_vector_drift(spark, odd).collect()}
    assert found.keys() == expected.keys() and found
    for key, (before, drift) in expected.items():
        assert found[key].prev_week_start == before and abs(found[key].drift - drift) < 1e-8


def test_text_vector_drift_groups_keys_instead_of_texts(spark, odd):
    plan = vj.text_vector_drift(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("doc_text" in line or "text#" in line.replace("query_text#", "") for line in grouped)
