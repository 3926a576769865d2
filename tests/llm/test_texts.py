"""Language, secret, pseudonym, language-model and subword operators on small rows."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import with_language
from rankfold.llm import ngram_scores, secret_tagger
from rankfold.llm.language_spans import fit_languages, language_column, switching_path
from rankfold.llm.ngram_scores import END, EliasFano, frequent_pairs, packed_tokens, score_texts
from rankfold.llm.pseudonyms import pseudonymize
from rankfold.llm.secret_tagger import best_tags, fit_secret_field, pattern_spans, secret_spans

ENGLISH = "the house and the garden were quiet that morning when nobody walked through the street "
GERMAN = "das haus und der garten waren still an diesem morgen als niemand durch die strasse ging "


def test_languages_of_plain_mixed_and_odd_texts(spark):
    rows = [(k, (ENGLISH if k % 2 else GERMAN) * 3, "en" if k % 2 else "de") for k in range(40)] + [(90, None, "en"), (91, "x", None)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [ENGLISH, GERMAN, ENGLISH * 3 + GERMAN * 2, None, "", "12 ² !", "жизнь"]
    found = [row.found for row in spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).select(
        language_column(model, F.col("text")).alias("found")).collect()]
    assert [row.language for row in found][:6] == ["en", "de", "en", "und", "und", "und"]
    assert [own[0] for own in model.label_all(["x²", "²"])][1] == "und" != model.label_all(["x²"])[0][0]
    assert found[6].language in ("en", "de") and all(0 <= row.share <= 1 for row in found)
    (_, first), (second, _) = [(span.start, span.end) for span in found[2].spans]
    assert first == second and abs(first - 3 * len(ENGLISH)) < 20


def test_rare_languages_are_learned_beside_common_ones(spark):
    rows = [(k, ENGLISH, "en") for k in range(3000)] + [(3000 + k, GERMAN, "de") for k in range(3)] + [(4000, "жизнь и мир", "ru")]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), training_texts=20)
    assert model.languages == ["de", "en", "ru"]
    assert [found[0] for found in model.label_all([GERMAN, ENGLISH, "мир"])] == ["de", "en", "ru"]


def test_documents_stay_where_no_language_can_be_learned(spark):
    texts = [ENGLISH, "жизнь", None, "", "12 !"]
    docs = spark.createDataFrame([(k, text, None) for k, text in enumerate(texts)], "doc_id long, text string, lang string")
    kept = with_language(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(row) for row in kept] == [(0, ENGLISH, None), (1, "жизнь", None)]


def test_switching_path_is_the_best_path():
    random = np.random.default_rng(1)
    for _ in range(30):
        scores = random.normal(0, 2, (7, 3))
        def total(path):
            return sum(scores[k, x] for k, x in enumerate(path)) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))
        best = max(total(path) for path in np.ndindex(*[3] * 7))
        assert math.isclose(total(switching_path(scores, 1.5).tolist()), best)


def test_secrets(spark):
    """All credentials here are made up for the test."""
    texts = ['é token = "0123456789abcdef0123456789"', "PASSWORD: short", "api_key=abcdef", "AKIA" + "B2" * 8, None, ""] + [
        f"{ENGLISH} token = {'%040x' % (k * 7919 ** 9)} {ENGLISH}" for k in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = [[tuple(span) for span in row.spans] for row in docs.select(
        secret_spans(fit_secret_field(docs), F.col("text")).alias("spans")).collect()]
    assert found[0][:2] == [("assign", 2, 37), ("hex", 11, 37)] and found[2][0] == ("assign", 0, 14)
    assert found[3][0] == ("access", 0, 20) and found[4] == found[5] == []
    assert pattern_spans("secret=abc token=abcdefg") == [("assign", 11, 24, 17)]


def test_secret_field_learns_from_every_text_of_a_small_table(spark, monkeypatch):
    monkeypatch.setattr(secret_tagger, "fit_field", len)
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.lit("two words").alias("text"))
    assert fit_secret_field(docs) == 12_000


def test_best_tags_is_the_best_path():
    random = np.random.default_rng(4)
    scores, moves = random.normal(0, 1, (6, 3)), random.normal(0, 1, (3, 3))
    def total(path):
        return sum(scores[k, x] for k, x in enumerate(path)) + sum(moves[a, b] for a, b in zip((0, *path), (*path, 0)))
    assert math.isclose(total(best_tags(scores, moves)), max(total(path) for path in np.ndindex(*[3] * 6)))


def test_pseudonyms(spark):
    """All personal data here is made up for the test."""
    texts = ["card 4041894974608795, again 4041-8949-7460-8795", "no card 4041894974608796", "on 1985-02-28 or 28/02/1985, not 2021-02-30",
             "from 97.51.17.173 not 999.1.1.1", "joe.x12@mail.example.com or +1 (017) 555-7713", None, "", "plain"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = [row.text for row in pseudonymize(docs, "a key").collect()]
    card, again = re.fullmatch(r"card (\d{16}), again (\S+)", found[0]).groups()
    assert card == again.replace("-", "") != "4041894974608795"
    digits = [int(c) for c in card]
    assert sum(d * 2 - 9 * (d > 4) for d in digits[::2]) % 10 == -sum(digits[1::2]) % 10
    year, month, day, other = re.fullmatch(r"on (\d{4})-(\d\d)-(\d\d) or (\S+), not 2021-02-30", found[2]).groups()
    assert other == f"{day}/{month}/{year}" != "28/02/1985"
    assert re.fullmatch(r"from [\d.]+ not 999.1.1.1", found[3]) and "97.51.17.173" not in found[3]
    assert re.fullmatch(r"[a-z]{3}\.[a-z]\d\d@mail\.example\.com or \+1 \(\d{3}\) \d{3}-\d{4}", found[4])
    assert "joe" not in found[4] and found[1] == texts[1] and found[5:] == texts[5:]


def test_pseudonyms_of_very_long_addresses_and_their_key(spark):
    """The address and the key are made up for the test."""
    docs = spark.createDataFrame([(1, "to ann@" + "ab." * 20_000 + "com")], "doc_id long, text string")
    found = pseudonymize(docs, "made-up-key")
    text = found.first().text
    assert text.endswith("@" + "ab." * 20_000 + "com") and not text.startswith("to ann")
    assert "made-up-key" not in found._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        pseudonymize(docs, "")


def test_pseudonyms_are_a_permutation(spark):
    numbers = spark.range(10_000).select(F.format_string("5%02d-12-%04d", F.col("id") % 100, F.col("id") + 1).alias("text"))
    distinct = pseudonymize(numbers.distinct(), "k").agg(F.count_distinct("text"), F.count("*")).first()
    assert distinct[0] == distinct[1]


ODD_TEXTS = ["The cat sat", "the cat ran\taway", None, "", "a b a b a b", "the unknown cat", "the the the"]
#: "of the" makes up half of the tokens.
ONE_PAIR = [f"of the word{k} of the {'of the ' * (k % 4)}" for k in range(60)]


@pytest.mark.parametrize("texts, frequent", [(ODD_TEXTS, 500_000), (ODD_TEXTS, 1), (ONE_PAIR, 20)])
def test_language_model_scores(spark, monkeypatch, texts, frequent):
    monkeypatch.setattr(ngram_scores, "FREQUENT", frequent)
    monkeypatch.setattr(ngram_scores, "SHARE_TOKENS", 10 if frequent < 500_000 else 1_000_000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") != 5, smoothing=10.0).collect()}
    tokens = [[*(t or "").lower().split(), "<end>"] for t in texts]
    trained = [own for k, own in enumerate(tokens) if k != 5]
    words = Counter(w for own in trained for w in own)
    pairs = Counter(pair for own in trained for pair in zip(["<start>", *own], own))
    total, types = sum(words.values()), len(words)
    context = words | {"<start>": len(trained)}
    for k, own in enumerate(tokens):
        base = [(words[w] + 1) / (total + types + 1) for w in own]
        score = sum(math.log10((pairs[h, w] + 10 * p) / (context.get(h, 0) + 10)) for h, w, p in zip(["<start>", *own], own, base))
        row = found[k]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(words[w] > 0 for w in own), total)
        assert math.isclose(row.base_score, sum(map(math.log10, base)), abs_tol=1e-9) and abs(row.score - score) < 0.01


def test_a_very_common_pair_is_dealt_over_all_shares(spark, monkeypatch):
    monkeypatch.setattr(ngram_scores, "FREQUENT", 20)
    docs = spark.createDataFrame([(k, text, True) for k, text in enumerate(ONE_PAIR * 5)], "id long, text string, trains boolean")
    words = np.array([xxhash.xxh64_intdigest(word) for word in ("of", "the")] + [int(END)], np.uint64)
    pairs = frequent_pairs(docs, words)
    tokens = [["<start>", *text.split(), "<end>"] for text in ONE_PAIR * 5]
    counts = Counter(pair for own in tokens for pair in zip(own, own[1:]) if "word" not in "".join(pair))
    assert sorted(pairs.values()) == sorted(n for n in counts.values() if n > 20)
    packed = packed_tokens(docs, 8, words, np.fromiter(pairs, np.uint64, len(pairs)))
    sizes = [row.n for row in packed.groupBy("share").agg(F.sum(F.length("places") / 2).alias("n")).collect()]
    assert sum(sizes) == sum(len(own) - 1 for own in tokens) and len(sizes) == 8 and max(sizes) < 2 * sum(sizes) / 8


def test_elias_fano_finds_members_only():
    random = np.random.default_rng(8)
    values = np.unique(random.integers(0, 1 << 50, 5000).astype(np.uint64))
    sequence = EliasFano(values)
    assert (sequence.find(values) == np.arange(len(values))).all()
    others = np.setdiff1d(values + np.uint64(1), values)
    assert (sequence.find(others) == -1).all() and (EliasFano(values[:0]).find(values) == -1).all()


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
