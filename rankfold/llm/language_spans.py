"""Language identification of whole texts and of the spans inside mixed ones.

Every word is scored for every language by the log-probability of its letter
triples, with marks for its beginning and end.  The
script of a word narrows the languages it may belong to.  A Viterbi pass with a
penalty for switching then labels the words of a text, so that a foreign word
or name does not break a span but a foreign sentence does.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.llm.frames import TEXT_BATCH, set_batch_rows

WORD = re.compile(r"[^\W\d_]+")

#: First code point of each range of letters and the script it belongs to.
SCRIPT_RANGES = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other"), (0x0E00, "Thai"),
    (0x0E80, "other"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"),
    (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"),
]
RANGE_STARTS = [start for start, _ in SCRIPT_RANGES]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
SCRIPT_OF_RANGE = [SCRIPTS.index(name) for _, name in SCRIPT_RANGES]

#: Triples are counted in this many cells, which bounds the model whatever the input.
CELLS = 1 << 16

#: Labelled texts of each language the model is fitted on, on average; more only sharpen the counts of rare features.
TRAINING_TEXTS = 20_000

#: A language may use a script if at least this share of its training words does.
SCRIPT_SHARE = 0.01

#: Log-odds that a span in another language must gain for each switch.
SWITCH_PENALTY = 12.0

#: Distinct words whose scores a task keeps at hand; beyond that it starts afresh.
KNOWN_WORDS = 150_000

UNDETERMINED = "und"


def script(word: str) -> int:
    return SCRIPT_OF_RANGE[bisect_right(RANGE_STARTS, ord(word[0])) - 1]


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the letter triples of ``words``, one word after the other, and where those of each word begin."""
    letters = np.frombuffer("".join(f"<{word.lower()}>" for word in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    cells = (letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA6B) + letters[2:] * np.uint32(0xC2B2AE35))
    inside = (letters[:-2] != ord(">")) & (letters[1:-1] != ord(">"))
    first = np.cumsum(inside)[letters[:-2] == ord("<")] - 1
    return (cells >> np.uint32(16))[inside], first


class LanguageModel:
    """Log-probabilities of feature cells and allowed scripts for each of ``languages``."""

    def __init__(self, languages: list[str], counts: np.ndarray, script_counts: np.ndarray):
        self.languages = languages
        self.weights = np.log((counts + 0.5) / (counts.sum(0) + 0.5 * CELLS)).astype(np.float32)
        self.allowed = script_counts >= SCRIPT_SHARE * np.maximum(1, script_counts.sum(0))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.empty((0, len(self.languages)), np.float32)

    def learn(self, words: set[str]) -> None:
        """Scores new ``words``: for each language the mean over triples, weighted up to four of them; the best is zero.

        A language that does not use a word's script falls behind by a switch; if none does, all score zero.
        """
        words = list(words - self.known.keys())
        if not words:
            return
        cells, first = features(words)
        sizes = np.diff(np.r_[first, len(cells)])[:, None]
        scores = np.add.reduceat(self.weights[cells], first) / sizes * np.minimum(4, sizes)
        allowed = self.allowed[[script(word) for word in words]]
        scores = np.where(allowed, scores, scores.min(1, keepdims=True) - SWITCH_PENALTY)
        scores = np.where(allowed.any(1, keepdims=True), scores - scores.max(1, keepdims=True), 0)
        size = len(self.known)
        if size + len(words) > len(self.scores):
            self.scores = np.concatenate([self.scores[:size], np.empty((size + 2 * len(words), scores.shape[1]), np.float32)])
        self.scores[size:size + len(words)] = scores
        self.known.update(zip(words, range(size, size + len(words))))

    def label_all(self, texts: list[str | None]) -> list[tuple[str, float, list[tuple[int, int, str]]]]:
        """``label`` for many texts; words are scored once for some texts at a time."""
        found = []
        for start in range(0, len(texts), 256):
            part = texts[start:start + 256]
            words = [WORD.findall(text) if text else [] for text in part]
            if self.languages:
                if len(self.known) > KNOWN_WORDS:
                    self.forget()
                self.learn(set().union(*words))
            found += map(self.label, part, words)
        return found

    def label(self, text: str | None, words: list[str]) -> tuple[str, float, list[tuple[int, int, str]]]:
        """The main language, the share of letters in it, and the spans (start, end, language) of ``text``."""
        if not self.languages or not any(char.isalpha() for word in words for char in word):
            return UNDETERMINED, 0.0, []
        scores = self.scores[list(map(self.known.__getitem__, words))]
        labels = switching_path(scores, SWITCH_PENALTY)
        if (labels == labels[0]).all():
            return self.languages[labels[0]], 1.0, [(0, len(text), self.languages[labels[0]])]
        letters = np.bincount(labels, weights=[len(w) for w in words], minlength=len(self.languages))
        best = int(letters.argmax())
        starts = [m.start() for m in WORD.finditer(text)]
        firsts = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1).tolist()]
        bounds = [0, *(starts[k] for k in firsts[1:]), len(text)]
        spans = [(a, b, self.languages[labels[k]]) for k, a, b in zip(firsts, bounds, bounds[1:])]
        return self.languages[best], float(letters[best] / letters.sum()), spans


def switching_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The labels (columns) with the highest sum of ``scores`` less ``penalty`` for each change of label."""
    best = int(scores.sum(0).argmax())
    gains = np.cumsum(scores - scores[:, [best]], axis=0, dtype=np.float64)
    lowest = np.minimum(np.minimum.accumulate(gains, axis=0), 0)
    if (gains - lowest).max() <= penalty / 2:  # no span in another label gains enough to pay for a switch
        return np.full(len(scores), best)
    totals, origins = scores[0].tolist(), []
    labels = range(len(totals))
    for row in scores[1:].tolist():
        top = max(totals)
        leader = totals.index(top)
        switched = top - penalty
        origins.append([k if totals[k] >= switched else leader for k in labels])
        totals = [(totals[k] if totals[k] >= switched else switched) + row[k] for k in labels]
    at = totals.index(max(totals))
    path = [at]
    for origin in reversed(origins):
        at = origin[at]
        path.append(at)
    return np.array(path[::-1])


def fit_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
                  id_column: str = "doc_id", training_texts: int = TRAINING_TEXTS) -> LanguageModel:
    """A model of the languages in ``labelled``, fitted on about ``training_texts`` rows of each, chosen by a hash of their id.

    A language with fewer rows is learned from all of them.  Rows without text or language are passed over.  The model's size depends on the number of languages only.
    """
    set_batch_rows(labelled.sparkSession, TEXT_BATCH)
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                           F.col(language_column).cast("string").alias("lang")).where("text is not null and lang is not null")
    languages = {row.lang: row.n for row in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    bounds = [F.lit(value) for lang, n in languages.items() if n > training_texts
              for value in (lang, math.ceil(training_texts / n * (1 << 30)))]
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.coalesce(
        F.create_map(*bounds)[F.col("lang")], F.lit(1 << 30))) if bounds else rows

    def count(batches):
        words: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                words.setdefault(lang, Counter()).update(WORD.findall(text.as_py()))
        cells = {}
        for lang, counts in words.items():
            if counts:
                at, first = features(list(counts))
                times = np.fromiter(counts.values(), float, len(counts))
                scripts = np.bincount([script(word) for word in counts], times, len(SCRIPTS))
                times = np.repeat(times, np.diff(np.r_[first, len(at)]))
                cells[lang] = np.concatenate([np.bincount(at, times, CELLS), scripts])
        for lang, own in cells.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)),
                                              pa.array(own[at])], ["lang", "cell", "n"])

    totals = sample.select("text", "lang").mapInArrow(count, "lang string, cell int, n double").groupBy(
        "lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(totals["lang"].unique())
    counts = np.zeros((CELLS + len(SCRIPTS), len(names)))
    counts[totals["cell"], pd.Categorical(totals["lang"], names).codes] = totals["n"]
    return LanguageModel(names, counts[:CELLS], counts[CELLS:])


def language_column(model: LanguageModel, text: Column) -> Column:
    """A struct with the main ``language`` of ``text``, its ``share`` of the letters, and the ``spans`` of all languages.

    A text that is null or has no letter is ``und`` with share zero and no spans.  ``spans`` cover the text from its
    first to its last code point.
    """
    @F.pandas_udf("language string, share double, spans array<struct<start: int, end: int, language: string>>")
    def label(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(model.label_all(texts.tolist()), columns=["language", "share", "spans"])

    # Otherwise a filter on the result would label every text once more.
    return label.asNondeterministic()(text)
