import numpy as np
import pytest
from rankfold.plans import text_jobs as tj
from tests import brute


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _vocab(folder):
    v = brute.table(folder, "wordpiece_vocab")
    vocab = dict(zip(v["token"], v["line_no"].astype(int)))
    return vocab, vocab.get("[UNK]", len(vocab))


def test_wordpiece_tokens_match_brute_force(spark, folder):
    vocab, unk = _vocab(folder)
    qa = brute.table(folder, "qa_lists")
    want = {int(i): brute.wordpiece(c["query"], vocab, unk) for i, c in zip(qa["list_id"], qa["context"])}
    got = {r.list_id: r.word_ids for r in tj.wordpiece_tokens(spark, folder).collect()}
    assert got == want
    enc = {r.list_id: r for r in tj.encoder_inputs(spark, folder).collect()}
    for k, words in want.items():
        if words is None:
            assert enc[k].input_ids is None
        else:
            assert enc[k].input_ids == [w[0] for w in words]
            assert enc[k].input_mask == [1] * len(words)
            assert enc[k].segment_ids == [0] * len(words)


def test_detokenize_round_trip(spark, folder):
    vocab, unk = _vocab(folder)
    inverse = {i: t for t, i in vocab.items()}
    qa = brute.table(folder, "qa_lists")
    got = {r.list_id: r.text for r in tj.wordpiece_detokenize(spark, folder).collect()}
    for i, c in zip(qa["list_id"], qa["context"]):
        words = brute.wordpiece(c["query"], vocab, unk)
        if words is None:
            assert got[int(i)] is None
            continue
        want = " ".join("[UNK]" if unk in w else "".join(
            inverse[p] if j == 0 else inverse[p][2:] for j, p in enumerate(w)) for w in words)
        assert got[int(i)] == want
        if "[UNK]" not in want:
            assert want == " ".join(brute.PIECE_WORDS.findall(c["query"].lower()))


def test_token_id_lookup_and_mean_embedding(spark, folder):
    wv = brute.table(folder, "word_vectors")
    index = dict(zip(wv["token"], wv["word_index"].astype(int)))
    qa = brute.table(folder, "qa_lists")
    got = {(r.list_id, r.variant): r.ids for r in tj.token_id_lookup(spark, folder).collect()}
    emb = {r.list_id: r.query_embedding for r in tj.mean_token_embedding(spark, folder).collect()}
    assert len(got) == 2 * len(qa)
    for i, c in zip(qa["list_id"], qa["context"]):
        toks = c["query_tokens"]
        if toks is None:
            assert got[(int(i), "bucket")] is None and got[(int(i), "drop")] is None
            np.testing.assert_allclose(emb[int(i)], np.zeros(20))
            continue
        bucket = [index[t] + 1 if t in index else 0 for t in toks]
        assert got[(int(i), "bucket")] == bucket
        assert got[(int(i), "drop")] == [index[t] if t in index else -1 for t in toks]
        if bucket:
            table = np.array([[((b * 31 + d * 17) % 101 - 50) / 100 for d in range(20)] for b in bucket])
            np.testing.assert_allclose(emb[int(i)], table.mean(axis=0), atol=1e-12)
        else:
            np.testing.assert_allclose(emb[int(i)], np.zeros(20))


@pytest.mark.parametrize("job,query", [
    ("token_id_lookup", "TOKEN_ID_LOOKUP_SQL"),
    ("mean_token_embedding", "MEAN_TOKEN_EMBEDDING_SQL"),
])
def test_against_reference_sql(spark, folder, job, query):
    from rankfold.plans import text_sql
    from tests.oracle import assert_same_rows
    assert_same_rows(getattr(tj, job)(spark, folder), folder, getattr(text_sql, query))
