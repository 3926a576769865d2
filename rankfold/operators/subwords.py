"""Learning a subword vocabulary by repeatedly joining the most frequent pair of pieces.

Every join depends on the counts after all joins before it, over all words.  One Spark
job for each join would take thousands of jobs.  Instead the next joins are predicted
from the most frequent words, and one job goes through all words with the predicted
joins and returns how each of them changes the counts of pairs.  With these exact counts
the joins are checked in order; those up to the first wrong one hold, and the next
prediction starts there.  So the result is that of joining one by one.

Word counts stay in a table.  The Spark driver holds the counts of pairs of pieces, of
which there are far fewer than words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.operators.ids import materialize

SPECIAL = ("[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]")

#: Most frequent words from which joins are predicted, and joins that are predicted at a time.
PREDICTING_WORDS = 30_000
AHEAD = 500

Pair = tuple[str, str]


def joined(pair: Pair) -> str:
    return pair[0] + pair[1][2:]


class PieceWords:
    """Words as lists of pieces, with their counts; keeps track of which words have a pair."""

    def __init__(self, words: list[str], counts: list[int]):
        self.words = [[word[0], *("##" + char for char in word[1:])] for word in words]
        self.counts, self.places = counts, defaultdict(set)
        for k, pieces in enumerate(self.words):
            for pair in zip(pieces, pieces[1:]):
                self.places[pair].add(k)

    def pairs(self) -> Counter:
        found = Counter()
        for pieces, count in zip(self.words, self.counts):
            for pair in zip(pieces, pieces[1:]):
                found[pair] += count
        return found

    def join(self, pair: Pair) -> Counter:
        """Joins ``pair`` wherever it stands, from left to right, and returns how the counts of all pairs change."""
        changes, whole = Counter(), joined(pair)
        for k in self.places.pop(pair, ()):
            old, new, at = self.words[k], [], 0
            while at < len(old):
                together = at + 1 < len(old) and (old[at], old[at + 1]) == pair
                new.append(whole if together else old[at])
                at += 1 + together
            if len(new) == len(old):  # an earlier join took the pair apart
                continue
            self.words[k] = new
            for other in zip(old, old[1:]):
                changes[other] -= self.counts[k]
            for other in zip(new, new[1:]):
                changes[other] += self.counts[k]
                self.places[other].add(k)
        return changes


class PairCounts:
    """Counts of pairs that change, and the highest of them; equal ones in code-point order."""

    def __init__(self, counts: dict[Pair, int]):
        self.counts = Counter(counts)
        self.heap = [(-count, pair) for pair, count in counts.items()]
        heapify(self.heap)

    def change(self, changes: dict[Pair, int]) -> None:
        for pair, change in changes.items():
            if change:
                self.counts[pair] += change
                heappush(self.heap, (-self.counts[pair], pair))

    def highest(self) -> tuple[int, Pair] | None:
        while self.heap:
            count, pair = self.heap[0]
            if -count == self.counts[pair]:
                return -count, pair
            heappop(self.heap)
        return None


def joins_in_order(counts: PairCounts, vocabulary: set[str], size: int, min_count: int, most: int, change) -> list[Pair]:
    """Up to ``most`` joins, each of the highest pair after ``change(step, pair)`` has given the changes that it causes.

    Ends where ``change`` gives None, the vocabulary is full or no pair is frequent enough.
    """
    found, known = [], set(vocabulary)
    while len(found) < most and len(known) < size and (top := counts.highest()) and top[0] >= min_count:
        changes = change(len(found), top[1])
        if changes is None:
            break
        counts.change(changes)
        found.append(top[1])
        known.add(joined(top[1]))
    return found


def pair_changes(done: list[Pair], next_joins: list[Pair]):
    """Per task: how each of ``next_joins``, after those ``done``, changes the counts of pairs in the task's words."""
    def changes(batches):
        rows = pd.concat([*batches, pd.DataFrame({"token": [], "n": []})])
        words = PieceWords(rows["token"].tolist(), rows["n"].astype(int).tolist())
        for pair in done:
            words.join(pair)
        for step, pair in enumerate(next_joins):
            found = [(step, *other, change) for other, change in words.join(pair).items() if change]
            if found:
                yield pd.DataFrame(found, columns=["step", "left", "right", "change"])

    return changes


def learn_subwords(counts: DataFrame, size: int = 2_000, min_count: int = 5) -> list[str]:
    """The vocabulary learned from words (``token``, not empty) and how often they occur (``count``).

    A word starts as its characters, each but the first after ``##``.  The pair of neighbours with the highest count is
    joined in all words, again and again, until there are ``size`` tokens or no pair occurs ``min_count`` times.  The
    result lists the special tokens, all starting pieces in code-point order, even beyond ``size``, and the joined ones
    in the order they were made.
    """
    words = materialize(counts.select("token", F.col("count").cast("bigint").alias("n")), "word-counts")
    letters = F.split("token", "")
    pieces = F.transform(letters, lambda char, at: F.when(at == 0, char).otherwise(F.concat(F.lit("##"), char)))
    starting = sorted(row[0] for row in words.select(F.explode(pieces)).distinct().collect())  # single characters
    neighbours = F.transform(F.sequence(F.lit(1), F.size("pieces") - 1), lambda at: F.struct(
        F.get("pieces", at - 1).alias("left"), F.get("pieces", at).alias("right")))
    pairs = words.select("n", pieces.alias("pieces")).filter(F.size("pieces") > 1).select("n", F.explode(neighbours).alias("pair"))
    exact = {(row.left, row.right): row.n for row in pairs.groupBy("pair.left", "pair.right").agg(F.sum("n").alias("n")).collect()}
    frequent = words.orderBy(F.desc("n"), "token").limit(PREDICTING_WORDS).collect()

    vocabulary, done = dict.fromkeys([*SPECIAL, *starting]), []
    while True:
        near = PieceWords([row.token for row in frequent], [row.n for row in frequent])
        for pair in done:
            near.join(pair)
        limits = set(vocabulary), size, min_count, AHEAD
        predicted = joins_in_order(PairCounts(exact), *limits, lambda step, pair: near.join(pair))
        if not predicted:
            return list(vocabulary)
        found = defaultdict(dict)
        for row in words.mapInPandas(pair_changes(done, predicted), "step int, left string, right string, change long").groupBy(
                "step", "left", "right").agg(F.sum("change").alias("change")).collect():
            found[row.step][row.left, row.right] = row.change
        checked = PairCounts(exact)
        right = joins_in_order(checked, *limits, lambda step, pair: found[step] if step < len(predicted) and predicted[step] == pair else None)
        exact = {pair: count for pair, count in checked.counts.items() if count}
        done += right
        vocabulary |= dict.fromkeys(map(joined, right))
