"""Subword vocabularies and abbreviations learned from a corpus."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from rankfold.models import cooccurrence
from rankfold.operators import corpus as co
from rankfold.operators import subwords
from rankfold.plans import corpus_jobs
from rankfold.sources.tables import read_table


def plain_vocabulary(counts, size, min_count):
    words = {word: [word[0], *("##" + c for c in word[1:])] for word in counts}
    found = [*subwords.SPECIAL, *sorted({p for pieces in words.values() for p in pieces})]
    while len(found) < size:
        pairs = Counter()
        for word, pieces in words.items():
            for pair in zip(pieces, pieces[1:]):
                pairs[pair] += counts[word]
        if not pairs or max(pairs.values()) < min_count:
            break
        best = min(pairs, key=lambda pair: (-pairs[pair], pair))
        whole = best[0] + best[1][2:]
        for word, pieces in words.items():
            new, at = [], 0
            while at < len(pieces):
                both = tuple(pieces[at:at + 2]) == best
                new.append(whole if both else pieces[at])
                at += 2 if both else 1
            words[word] = new
        found += [whole] if whole not in found else []
    return found


def test_vocabulary_equals_joining_one_by_one(spark, sf001, monkeypatch):
    counts = co.token_counts(spark.read.parquet(f"{sf001}/corpus_files.parquet")).where(F.length("token") < 30)
    rows = {row["token"]: row["count"] for row in counts.orderBy(F.desc("count"), "token").limit(400).collect()} | {"aaaaa": 9, "aaa": 7, "é": 5}
    table = spark.createDataFrame(list(rows.items()), "token string, count long").repartition(3)
    expected = plain_vocabulary(rows, 400, 5)
    assert subwords.learn_subwords(table, 400) == expected
    monkeypatch.setattr(subwords, "PREDICTING_WORDS", 40)  # predictions are often wrong now
    monkeypatch.setattr(subwords, "AHEAD", 60)
    assert subwords.learn_subwords(table, 400) == expected
    assert subwords.learn_subwords(table.where("false")) == list(subwords.SPECIAL)


def test_learned_vocabulary_serves_the_wordpiece_tokenizer(spark, sf001):
    vocab = corpus_jobs.subword_vocab_fit(spark, sf001)
    tokens = [row.token for row in vocab.orderBy("line_no").collect()]
    assert len(tokens) == len(set(tokens)) and tokens[:5] == list(subwords.SPECIAL)
    words = co.token_counts(spark.read.parquet(f"{sf001}/corpus_files.parquet")).select(F.col("token").alias("text"))
    known = set(tokens)
    for word, in words.collect():
        assert word[0] in known and all("##" + char in known for char in word[1:])


def test_abbreviations_keep_sentences_whole(spark):
    """The texts are made up for the test."""
    texts = [f"Vino el Dr. Pérez {k}. La Sra. Gil y EE.UU. no. Fue así... Sí! Dr.\nFin. " for k in range(25)]
    texts += ["Dr. Pérez dr. Gil\nOtra línea.  Y más", "", "﻿no. No no no no", "Hola.Adiós. Dr.! No", "fin de obra, fin de turno, fin de mes y fin"]
    files = spark.createDataFrame([(f"f{k:02}", t) for k, t in enumerate(texts)], "path string, text string")
    known = co.abbreviations(files)
    assert {row.word for row in known.collect()} == {"dr", "sra", "ee.uu"}
    found = {}
    for row in co.whole_sentences(files, known).orderBy("path", "sentence_no").collect():
        found.setdefault(row.path, []).append(row.sentence)
    assert found["f00"] == ["Vino el Dr. Pérez 0.", "La Sra. Gil y EE.UU. no.", "Fue así...", "Sí!", "Dr.", "Fin."]
    assert found["f25"] == ["Dr. Pérez dr. Gil", "Otra línea.", "Y más"] and "f26" not in found
    assert found["f28"] == ["Hola.Adiós.", "Dr.!", "No"]


def test_without_abbreviations_sentences_stay_the_same(spark, sf001):
    files = spark.read.parquet(f"{sf001}/corpus_files.parquet")
    none = spark.createDataFrame([], "word string")
    assert sorted(co.whole_sentences(files, none).collect()) == sorted(co.sentence_rows(files).collect())
    plain = {row.path: re.sub(r"\s", "", "".join(row.s)) for row in co.sentence_rows(files).groupBy("path").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("sentence_no", "sentence"))), lambda x: x.sentence).alias("s")).collect()}
    learned = corpus_jobs.abbreviation_sentences(spark, sf001)
    again = {row.path: re.sub(r"\s", "", "".join(row.s)) for row in learned.groupBy("path").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("sentence_no", "sentence"))), lambda x: x.sentence).alias("s")).collect()}
    assert again == plain


def test_full_blocks_are_divided_without_changing_the_vectors(spark, sf001, monkeypatch):
    files = read_table(spark, sf001, "corpus_files")
    whole = {row.token: row.vector for row in cooccurrence.fit_word_vectors(files, dim=5).collect()}
    monkeypatch.setattr(cooccurrence, "TASK_ENTRIES", 100)
    matrix = spark.createDataFrame([(0, k // 250) for k in range(300)], "row_block int, block int")
    assert {tuple(row) for row in cooccurrence.block_parts(matrix).collect()} == {(0, 0, 3), (0, 1, 1)}
    divided = {row.token: row.vector for row in cooccurrence.fit_word_vectors(files, dim=5).collect()}
    assert divided.keys() == whole.keys() and all(np.allclose(divided[t], whole[t], atol=1e-6) for t in whole)
