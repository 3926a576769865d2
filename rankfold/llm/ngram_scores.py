"""Scores texts with a word-pair language model that is spread over tasks.

The model smooths pairs with single words: the probability of ``w`` after ``h``
is ``(c(hw) + m * p(w)) / (c(h) + m)``.  Its logarithm is a part that depends on
``w`` and what precedes it, less a part that depends on ``h`` alone.  So all that
a token needs is known where its word is counted, and one shuffle by word both
counts the corpus and scores it.  A word with very many occurrences is spread
further by its preceding word, and a pair with very many occurrences by text:
such words and pairs are counted beforehand.

Each share of the words is a trie in two levels, held in flat buffers: words,
and below each word the words that precede it, as one Elias-Fano sequence of
numbers relative to their parent, with a quantized log-probability each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.llm.frames import set_batch_rows, written

#: Weight of a word's own probability against what was seen after a word, in tokens.
SMOOTHING = 200.0

#: Tokens counted and scored in one task, and occurrences from which a word or a pair is spread over several.
SHARE_TOKENS = 3_000_000
FREQUENT = 500_000

#: Texts packed together; more of them share more words.
PACKED_TEXTS = 10_000

#: Bits of a preceding word's number, and steps of a log-probability for each power of ten.
CODE_BITS = 40
STEPS = 2048

#: What is added up for each text, and how it is packed on the way.
SUMS = {"n_tokens": np.uint32, "n_known": np.uint32, "base_score": np.float64, "score": np.float64}

#: The end of a text as a token, and the place before its first word.
END, START = np.uint64(1), np.uint64(2)


class EliasFano:
    """A growing sequence of whole numbers in about ``2 + log2(largest / length)`` bits each."""

    def __init__(self, values: np.ndarray):
        self.length = len(values)
        largest = int(values[-1]) if len(values) else 0
        self.low_bits = max(0, int(math.log2(max(1, largest / max(1, self.length)))))
        self.bytes_each = -(-self.low_bits // 8)  # low parts are kept in whole bytes
        self.low_bits = 8 * self.bytes_each
        low = values & np.uint64((1 << self.low_bits) - 1)
        self.lows = low.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :self.bytes_each].tobytes()
        high = (values >> np.uint64(self.low_bits)).astype(np.int64) + np.arange(self.length)
        bits = np.zeros((int(high[-1]) if self.length else 0) + 1, bool)
        bits[high] = True
        self.highs = np.packbits(bits).tobytes()

    def find(self, values: np.ndarray) -> np.ndarray:
        """Positions of ``values`` (sorted or not); -1 for those that the sequence lacks."""
        if not self.length:
            return np.full(len(values), -1)
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.highs, np.uint8)))[:self.length]
        groups = ones - np.arange(self.length)  # the high part of every element
        lows = np.zeros((self.length, 8), np.uint8)
        lows[:, :self.bytes_each] = np.frombuffer(self.lows, np.uint8).reshape(self.length, self.bytes_each)
        lows = lows.view("<u8").ravel()
        high, low = (values >> np.uint64(self.low_bits)).astype(np.int64), values & np.uint64((1 << self.low_bits) - 1)
        first, last = np.searchsorted(groups, high), np.searchsorted(groups, high, "right")
        end = last.copy()
        while (open_ := first < last).any():  # successor search among elements with the same high part
            middle = (first + last) // 2
            below = open_ & (lows[np.minimum(middle, self.length - 1)] < low)
            first, last = np.where(below, middle + 1, first), np.where(open_ & ~below, middle, last)
        found = first < end
        found &= lows[np.minimum(first, self.length - 1)] == low
        return np.where(found, first, -1)


class PairTrie:
    """Words with their counts, and for each of them the preceding words with quantized log-probabilities."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, parents: np.ndarray, before: np.ndarray,
                 pair_counts: np.ndarray, alone: np.ndarray, smoothing: float):
        """``parents``: positions in the sorted ``words``; pairs are sorted by parent, then ``before``."""
        self.words, self.counts = EliasFano(words), counts
        self.pairs = EliasFano(parents.astype(np.uint64) << np.uint64(CODE_BITS) | before)
        exact = np.log10(pair_counts + smoothing * alone[parents])
        self.lowest = exact.min(initial=0)
        self.codes = np.round((exact - self.lowest) * STEPS).astype(np.uint16)

    def pair_scores(self, parents: np.ndarray, before: np.ndarray, unseen: np.ndarray) -> np.ndarray:
        """log10 of ``c(hw) + m * p(w)`` for pairs; ``unseen`` where the pair was never counted."""
        at = self.pairs.find(np.maximum(parents, 0).astype(np.uint64) << np.uint64(CODE_BITS) | before)
        known = (at >= 0) & (parents >= 0)
        return np.where(known, self.codes[at] / STEPS + self.lowest, unseen) if len(self.codes) else unseen


def word_codes(text: str | None) -> np.ndarray:
    """64-bit numbers of the words of a text, and the end."""
    code = xxhash.xxh64_intdigest
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.array([*map(code, words), END], np.uint64)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (its 64-bit number, signed), how often it occurs (``n``) and how often in training texts (``trained``)."""
    def count(batches):
        for batch in batches:
            flags = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            codes = [word_codes(text.as_py()) for text in batch.column(0)]
            trained = np.repeat(flags, [len(c) for c in codes])
            words, at = np.unique(np.concatenate([np.empty(0, np.uint64), *codes]), return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(np.bincount(at, minlength=len(words))),
                                              pa.array(np.bincount(at[trained], minlength=len(words)))],
                                             ["word", "n", "trained"])

    rows = docs.select("text", "trains").mapInArrow(count, "word long, n long, trained long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained"))


def preceding(codes: list[np.ndarray]) -> np.ndarray:
    """The leading bits of the word before each token of some texts."""
    return np.concatenate([np.empty(0, np.uint64), *(part for own in codes for part in ([START], own[:-1]))]).astype(
        np.uint64) >> np.uint64(64 - CODE_BITS)


def pair_keys(words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One 64-bit number for each pair."""
    mixed = (words ^ before * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def frequent_pairs(docs: DataFrame, frequent: np.ndarray) -> dict[int, int]:
    """How often training texts have each pair with more than ``FREQUENT`` occurrences, by its key.

    Both words of such a pair are ``frequent`` themselves, or the first is the start of a text; no others are counted.
    """
    firsts = np.append(frequent, START) >> np.uint64(64 - CODE_BITS)

    def count(batches):
        for batch in batches:
            codes = [word_codes(text.as_py()) for text in batch.column(0)]
            words, before = np.concatenate([np.empty(0, np.uint64), *codes]), preceding(codes)
            trained = np.repeat(batch.column(1).to_numpy(zero_copy_only=False).astype(bool), [len(own) for own in codes])
            chosen = np.isin(words, frequent) & np.isin(before, firsts)
            pairs, at = np.unique(pair_keys(words[chosen], before[chosen]), return_inverse=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(pairs.view(np.int64)), pa.array(np.bincount(at, minlength=len(pairs))),
                pa.array(np.bincount(at[trained[chosen]], minlength=len(pairs)))], ["pair", "n", "trained"])

    if not len(frequent):
        return {}
    counts = docs.select("text", "trains").mapInArrow(count, "pair long, n long, trained long").groupBy("pair").agg(
        F.sum("n").alias("n"), F.sum("trained").alias("trained"))
    return {row.pair % (1 << 64): row.trained for row in counts.where(F.col("n") > FREQUENT).collect()}


def packed_tokens(docs: DataFrame, shares: int, frequent: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """Tokens dealt by word into ``share``s, as one row of flat buffers for each share and batch of texts.

    ``frequent`` words are dealt by the word before them as well, and the tokens of frequent ``pairs`` by text.
    """
    kind = docs.schema["id"].dataType.simpleString()
    schema = f"share int, batch long, ids array<{kind}>, trains binary, words binary, runs binary, before binary, places binary"

    def pack(batches):
        number = TaskContext.get().partitionId() << 32
        for whole in batches:
            for start in range(0, whole.num_rows, 1 << 16):
                number += 1
                batch = whole.slice(start, 1 << 16)
                codes = [word_codes(text.as_py()) for text in batch.column(1)]
                words, before = np.concatenate(codes), preceding(codes)
                places = np.repeat(np.arange(len(codes), dtype=np.uint16), [len(own) for own in codes])
                dealt, spread = words >> np.uint64(20), np.flatnonzero(np.isin(words, frequent))
                dealt[spread] = keys = pair_keys(words[spread], before[spread])
                apart = np.isin(keys, pairs)
                dealt[spread[apart]] += places[spread[apart]].astype(np.uint64)
                dealt %= np.uint64(shares)
                order = np.lexsort((words, dealt))
                words, before, places, dealt = words[order], before[order], places[order], dealt[order]
                bounds = np.searchsorted(dealt, np.arange(shares + 1, dtype=np.uint64))
                trains = batch.column(2).to_numpy(zero_copy_only=False).astype(np.uint8)
                rows = []
                for share in np.flatnonzero(np.diff(bounds)).tolist():
                    part = slice(bounds[share], bounds[share + 1])
                    distinct, runs = np.unique(words[part], return_counts=True)
                    own, local = np.unique(places[part], return_inverse=True)
                    rows.append({
                        "share": share, "ids": batch.column(0).take(pa.array(own)), "trains": trains[own].tobytes(),
                        "words": distinct.tobytes(), "runs": runs.astype(np.uint32).tobytes(),
                        "before": before[part].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :CODE_BITS // 8].tobytes(),
                        "places": local.astype(np.uint16).tobytes()})
                for row in rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["share"]], pa.int32()), pa.array([number]),
                         pa.ListArray.from_arrays(pa.array([0, len(row["ids"])], pa.int32()), row["ids"]),
                         *(pa.array([row[name]], pa.binary()) for name in ("trains", "words", "runs", "before", "places"))],
                        [field.split()[0] for field in schema.split(", ")])

    return docs.select("id", "text", "trains").mapInArrow(pack, schema)


def score_share(table: pa.Table, total: int, types: int, texts: int, smoothing: float,
                frequent: dict[int, int], frequent_pairs: dict[int, int]) -> pa.Table:
    """Counts one share of the words, builds its trie, and adds up the scores of its tokens by text.

    ``frequent`` words and pairs come with their counts, as other shares have the rest of their occurrences.
    """
    buffers = {name: [np.frombuffer(x.as_py(), kind) for x in table.column(name)] for name, kind in (
        ("trains", np.uint8), ("words", np.uint64), ("runs", np.uint32), ("before", np.uint8), ("places", np.uint16))}
    firsts = np.cumsum([0, *map(len, buffers["trains"])])
    place = np.concatenate([places.astype(np.int64) + first for places, first in zip(buffers["places"], firsts)])
    trained = np.concatenate(buffers["trains"]).astype(bool)[place]
    before = np.zeros((len(place), 8), np.uint8)
    before[:, :CODE_BITS // 8] = np.concatenate(buffers["before"]).reshape(-1, CODE_BITS // 8)
    before = before.view("<u8").ravel()
    words, word = np.unique(np.concatenate(buffers["words"]), return_inverse=True)
    word = np.repeat(word, np.concatenate(buffers["runs"]))
    del buffers

    counts = np.bincount(word[trained], minlength=len(words))
    for k in np.flatnonzero(np.isin(words, np.fromiter(frequent, np.uint64, len(frequent)))):
        counts[k] = frequent[int(words[k])]
    alone = (counts + 1) / (total + types + 1)
    seen = np.flatnonzero(counts)
    parent_of = np.full(len(words), -1)
    parent_of[seen] = np.arange(len(seen))
    keys, at = np.unique(word.astype(np.uint64) << np.uint64(CODE_BITS) | before, return_inverse=True)
    pairs = np.bincount(at[trained], minlength=len(keys))
    key_word, key_before = (keys >> np.uint64(CODE_BITS)).astype(np.int64), keys & np.uint64((1 << CODE_BITS) - 1)
    if frequent_pairs:
        spread = pair_keys(words[key_word], key_before)
        for k in np.flatnonzero(np.isin(spread, np.fromiter(frequent_pairs, np.uint64, len(frequent_pairs)))):
            pairs[k] = frequent_pairs[int(spread[k])]
    kept = pairs > 0
    trie = PairTrie(words[seen], counts[seen], parent_of[key_word[kept]], key_before[kept], pairs[kept], alone[seen], smoothing)

    parents = trie.words.find(words)
    known = np.where(parents >= 0, trie.counts[parents], 0) if len(seen) else np.zeros(len(words), int)
    scores = trie.pair_scores(parents[key_word], key_before, np.log10(smoothing * alone)[key_word])
    as_context = np.where(words == END, 0.0, np.log10(known + smoothing))
    first = np.log10(texts + smoothing) * (before == START >> np.uint64(64 - CODE_BITS))
    by_text = [np.bincount(place, values, int(firsts[-1])).astype(kind) for kind, values in zip(SUMS.values(), (
        None, (known > 0)[word], np.log10(known + 1)[word] - math.log10(total + types + 1), scores[at] - as_context[word] - first))]
    return pa.table([table.column("batch"), table.column("ids"), *(
        pa.array([sums[a:b].tobytes() for a, b in zip(firsts, firsts[1:])], pa.binary()) for sums in by_text)],
        ["batch", "ids", *SUMS])


def add_up(table: pa.Table) -> pa.Table:
    """Sums by id of what the shares found for one batch of texts."""
    ids = pa.concat_arrays([chunk.flatten() for chunk in table.column("ids").chunks])
    sums = [np.frombuffer(b"".join(table.column(name).to_pylist()), kind).astype(kind if kind is np.float64 else np.int64)
            for name, kind in SUMS.items()]
    added = pa.table([ids, *map(pa.array, sums)], ["id", *SUMS]).group_by("id").aggregate([(name, "sum") for name in SUMS])
    return added.select(["id", *(f"{name}_sum" for name in SUMS)]).rename_columns(["id", *SUMS])


def score_texts(docs: DataFrame, trains: Column, id_column: str = "doc_id", text_column: str = "text",
                smoothing: float = SMOOTHING) -> DataFrame:
    """For each id: ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (of all training texts),
    ``base_score`` and ``score``.

    The model learns from the rows for which ``trains`` holds.  Tokens are words between spaces and the controls 9 to 13,
    ASCII capitals as small letters, and the end of the text; a null text has the end only.  Scores are log10
    probabilities of the whole text: ``base_score`` under single words with one added to every count, ``score`` under the
    smoothed word pairs.  Texts of rows that repeat an id are added up.  An empty table gives an empty result.
    """
    set_batch_rows(docs.sparkSession, PACKED_TEXTS)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.coalesce(trains, F.lit(False)).alias("trains"))
    counts = written(word_counts(texts), "word-counts")
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("trained"), F.lit(0)),
                      F.count_if(F.col("trained") > 0), F.max(F.when(F.col("word") == int(END), F.col("trained")))).first()
    tokens, total, types, trained_texts = sums[0], sums[1], sums[2], sums[3] or 0
    frequent = {row.word % (1 << 64): row.trained for row in counts.where(F.col("n") > FREQUENT).collect()}
    frequent_codes = np.fromiter(frequent, np.uint64, len(frequent))
    pairs = frequent_pairs(texts, frequent_codes)
    shares = max(1, math.ceil(tokens / SHARE_TOKENS))

    def score(table: pa.Table) -> pa.Table:
        return score_share(table, total, types, trained_texts, smoothing, frequent, pairs)

    kind = texts.schema["id"].dataType.simpleString()
    packed = packed_tokens(texts, shares, frequent_codes, np.fromiter(pairs, np.uint64, len(pairs)))
    parts = packed.groupBy("share").applyInArrow(
        score, f"batch long, ids array<{kind}>, " + ", ".join(f"{name} binary" for name in SUMS))
    sums = parts.groupBy("batch").applyInArrow(add_up, f"id {kind}, n_tokens long, n_known long, base_score double, score double")
    return sums.groupBy("id").agg(*[F.sum(name).alias(name) for name in SUMS]).select(
        F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        "base_score", "score")
