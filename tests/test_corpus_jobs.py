from collections import Counter

import pytest
import regex

from rankfold.functions import text as tx
from rankfold.plans import corpus_jobs as cj
from tests import brute

SPACE = r"\p{White_Space}"


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _files(folder):
    return brute.table(folder, "corpus_files")


def test_worked_tokenization(spark):
    df = spark.createDataFrame([("I don't like Sam's shoes.",)], "t string")
    got = df.select(tx.word_tokens(df.t).alias("x")).first().x
    assert got == ["I", "do", "n't", "like", "Sam", "'s", "shoes", "."]


def test_word_tokens_and_counts(spark, folder):
    files = _files(folder)
    want = {(p, i): t for p, text in zip(files["path"], files["text"])
            for i, t in enumerate(brute.word_tokens(text))}
    got = {(r.path, r.token_no): r.token for r in cj.corpus_word_tokens(spark, folder).collect()}
    assert got == want
    counts = cj.distinct_token_count(spark, folder).first()
    assert (counts.n_tokens, counts.n_distinct) == (len(want), len(set(want.values())))


def test_vocab_export(spark, folder):
    files = _files(folder)
    counts = Counter(t.lower() for text in files["text"] for t in brute.word_tokens(text))
    kept = sorted(((-c, t) for t, c in counts.items() if c >= 5))
    want = [(t, i, -c) for i, (c, t) in enumerate(kept)]
    got = sorted((r["token"], r["id"], r["count"]) for r in cj.corpus_vocab_export(spark, folder).collect())
    assert got == sorted(want)


def test_approx_token_frequencies_within_bounds(spark, folder):
    files = _files(folder)
    counts = Counter(t.lower() for text in files["text"] for t in brute.word_tokens(text))
    n = sum(counts.values())
    rows = cj.approx_token_frequencies(spark, folder).collect()
    assert [r.freq_rank for r in rows] == list(range(1, len(rows) + 1))
    for r in rows:
        assert abs(r.est_count - counts[r.token]) <= 0.001 * n
    ranked = sorted(counts.values(), reverse=True)
    cutoff = ranked[min(99, len(ranked) - 1)] + 0.002 * n
    reported = {r.token for r in rows}
    assert {t for t, c in counts.items() if c >= cutoff} <= reported


def test_stopwords(spark, folder):
    lines = brute.table(folder, "stopword_lines").sort_values("line_no")
    want = []
    for no, text in zip(lines["line_no"], lines["text"]):
        if no == 0:
            continue
        text = brute.strip_bom(text)
        if regex.fullmatch(rf"{SPACE}*", text):
            continue
        want.append((int(no), text.split("\t", 1)[0]))
    got = sorted((r.line_no, r.word) for r in cj.stopword_list(spark, folder).collect())
    assert got == want
    stop = {regex.sub(rf"^{SPACE}+|{SPACE}+$", "", w).lower() for _, w in want}
    files = _files(folder)
    kept = {(p, i): t for p, text in zip(files["path"], files["text"])
            for i, t in enumerate(brute.word_tokens(text)) if t.lower() not in stop}
    got_kept = {(r.path, r.token_no): r.token for r in cj.stopword_removal(spark, folder).collect()}
    assert got_kept == kept


def test_sentences_and_regex_tokens(spark, folder):
    files = _files(folder)
    breaks = regex.compile(rf"(?<=[.!?])(?={SPACE}|\Z)|\n")
    want = {}
    for p, text in zip(files["path"], files["text"]):
        pieces = [regex.sub(rf"^{SPACE}+|{SPACE}+$", "", s) for s in breaks.split(brute.strip_bom(text))]
        for i, s in enumerate(x for x in pieces if x):
            want[(p, i)] = s
    got = {(r.path, r.sentence_no): r.sentence for r in cj.sentence_rows(spark, folder).collect()}
    assert got == want
    social = regex.compile(r"#[\p{L}\p{N}_]+|@[\p{L}\p{N}_]+|!+")
    want_social = {(p, i): t for p, text in zip(files["path"], files["text"])
                   for i, t in enumerate(social.findall(brute.strip_bom(text)))}
    got_social = {(r.path, r.token_no): r.token for r in cj.regex_tokens(spark, folder).collect()}
    assert got_social == want_social


def test_regex_match_filter(spark, folder):
    files = _files(folder)
    tokens = {t for text in files["text"] for t in brute.word_tokens(text)}
    want = {(p, t) for p in (".*ing", "^a") for t in tokens if regex.match(p, t)}
    got = {(r.pattern, r.token) for r in cj.regex_match_filter(spark, folder).collect()}
    assert got == want


def test_whitespace_tokens(spark, folder):
    j = brute.table(folder, "ranked_judgments")
    texts = set(j["TEXTO_COMPARACION"].dropna()) | set(j["D_EVENTO"].dropna())
    got = {r.text: r.tokens for r in cj.whitespace_tokens(spark, folder).collect()}
    assert set(got) == texts
    for t in texts:
        assert got[t] == regex.findall(r"[^ \t\n\r\x0b\x0c]+", t.lower())


def test_word_vector_vocab_export(spark, folder):
    wv = brute.table(folder, "word_vectors")
    got = sorted((r.line_no, r.token) for r in cj.word_vector_vocab_export(spark, folder).collect())
    assert got == sorted(zip(wv["word_index"].astype(int), wv["token"]))


@pytest.mark.parametrize("job,query", [
    ("word_vector_vocab_export", "WORD_VECTOR_VOCAB_EXPORT_SQL"),
    ("stopword_list", "STOPWORD_LIST_SQL"),
    ("whitespace_tokens", "WHITESPACE_TOKENS_SQL"),
    ("regex_tokens", "REGEX_TOKENS_SQL"),
])
def test_against_reference_sql(spark, folder, job, query):
    from rankfold.plans import corpus_sql
    from tests.oracle import assert_same_rows
    assert_same_rows(getattr(cj, job)(spark, folder), folder, getattr(corpus_sql, query))
