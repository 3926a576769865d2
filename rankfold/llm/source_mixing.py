"""Mixing documents of several, possibly overlapping sources to target weights.

Documents that belong to the same sources are interchangeable, so they are
added up first: one row for each membership pattern.  A min-cost flow on those
rows then sends words from patterns to sources.  A source takes at most its
target; the first copy of a pattern's words is free and every further copy
costs more than the one before, so nothing is repeated while fresh words are
left.  Last, a seeded order of the documents decides which of a pattern's
documents give its share: all up to a cut, which is one value per pattern, so
that applying it needs no sort and no shuffle of the documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from rankfold.llm.frames import written

#: Cells of the seeded order; only the cell in which a pattern's cut lies is sorted.
CELLS = 1 << 14


def share_out(sizes: Sequence[int], weights: Sequence[int], total: Fraction, most: int) -> list[Fraction]:
    """``total`` divided by weight; no part exceeds ``most`` times its size, what is above goes to the others by weight."""
    parts, left = [Fraction(0)] * len(sizes), set(range(len(sizes)))
    while left:
        rest = total - sum(parts[k] for k in range(len(sizes)) if k not in left)
        weight = sum(weights[k] for k in left)
        for k in left:
            parts[k] = rest * weights[k] / weight
        above = {k for k in left if parts[k] > most * sizes[k]}
        if not above:
            break
        for k in above:
            parts[k] = Fraction(most * sizes[k])
        left -= above
    return parts


def route(patterns: Sequence[tuple[Sequence[int], int]], quotas: Sequence[int], copies: int) -> list[int]:
    """Words each pattern gives in a maximum flow of least cost.

    ``patterns``: the sources a pattern belongs to and its words.  Copy ``c`` of a word costs ``c``; since costs only
    arise where a pattern's words are drawn, cheapest augmenting paths are found copy by copy.
    """
    flow = [dict.fromkeys(members, 0) for members, _ in patterns]
    free = list(quotas)
    members_of = [[] for _ in quotas]
    for p, (members, _) in enumerate(patterns):
        for s in members:
            members_of[s].append(p)
    for copy in range(1, copies + 1):
        for p, (_, words) in enumerate(patterns):
            while (room := copy * words - sum(flow[p].values())) > 0:
                came, queue, end = {}, [], None
                for s in flow[p]:
                    came[s] = None
                    queue.append(s)
                for s in queue:  # breadth first over sources; a pattern in between moves words from one to another
                    if free[s] > 0:
                        end = s
                        break
                    for q in members_of[s]:
                        if flow[q][s] > 0:
                            for t in flow[q]:
                                if t not in came:
                                    came[t] = (s, q)
                                    queue.append(t)
                if end is None:
                    break
                path, at = [], end
                while came[at]:
                    path.append((*came[at], at))
                    at = came[at][0]
                amount = min([room, free[end], *(flow[q][s] for s, q, _ in path)])
                flow[p][at] += amount
                for s, q, t in path:
                    flow[q][s] -= amount
                    flow[q][t] += amount
                free[end] -= amount
    return [sum(x.values()) for x in flow]


def cuts(sized: DataFrame, taken: DataFrame, seed: int) -> DataFrame:
    """For each ``pattern``: whole ``copies`` of all its documents, and the last place in the seeded order that gets one more.

    ``sized``: ``pattern``, ``id``, ``size``; ``taken``: ``pattern``, ``copies`` and the words ``more`` beyond them.
    """
    placed = sized.where("size > 0").join(F.broadcast(taken.where("more > 0")), "pattern").withColumn(
        "place", place(F.col("id"), seed)).withColumn("cell", cell(F.col("place")))
    cells = placed.groupBy("pattern", "more", "cell").agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("pattern").orderBy("cell")) - F.col("size")
    last_cell = cells.withColumn("before", before).where("before < more and before + size >= more").select(
        "pattern", "cell", (F.col("more") - F.col("before")).alias("rest"))
    inside = placed.join(F.broadcast(last_cell), ["pattern", "cell"]).groupBy("pattern", "rest", "place").agg(
        F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("pattern").orderBy("place"))
    # A document is in if that brings the sum nearer to what is wanted.
    last = inside.withColumn("upto", upto).withColumn("in", F.expr("2 * upto - size <= 2 * rest")).groupBy("pattern").agg(
        F.max(F.when(F.col("in"), F.col("place"))).alias("last"), F.min("place").alias("first"))
    return last.select("pattern", F.coalesce("last", F.col("first") - 1).alias("last"))


def place(record_id: Column, seed: int) -> Column:
    """A document's place in the seeded order: a number from 0 to 2^62 - 1."""
    return F.shiftrightunsigned(F.xxhash64(record_id, F.lit(seed)), 2)


def cell(at: Column) -> Column:
    return F.shiftright(at, 62 - CELLS.bit_length() + 1)


def mix_sources(docs: DataFrame, sources: Column, size: Column, id_column: str = "doc_id",
                weights: Sequence[int] = (5, 2, 1), share: Fraction = Fraction(3, 2), copies: int = 2, seed: int = 7,
                result_column: str = "mix") -> DataFrame:
    """``docs`` with a struct in ``result_column``: ``size``, ``copies`` (how often the mix takes the document), and
    ``memberships``, an array with ``source``, ``source_size`` and ``target`` for each of its sources.

    ``sources`` is an array of the sources a document belongs to; an array without elements means none, and such a
    document is not taken.  Null is a source of its own and comes last.  The sources in order of their code points
    weigh ``weights``, repeating, and share ``share`` of all words; none gets more than ``copies`` times its own.
    Targets are met to within half a document.  Rows that repeat an id are taken together, null ids too.  Documents of
    size zero are taken as often as every document of their pattern.  An empty table gives an empty result.

    One row for each source and each pattern of sources reaches the Spark driver, never one for each document.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c != result_column]).alias("row"),
                       F.array_sort(F.array_distinct(sources)).alias("pattern"),
                       F.coalesce(size, F.lit(0)).cast("long").alias("size"), docs[id_column].alias("id"))
    spark = docs.sparkSession
    sized = written(rows.select("pattern", "id", "size"), "sized-documents")
    patterns = sized.groupBy("pattern").agg(F.sum("size").alias("size")).collect()
    names = sorted({s for p in patterns for s in p.pattern or []}, key=lambda s: (s is None, (s or "").encode()))
    number = {name: k for k, name in enumerate(names)}
    sizes = [0] * len(names)
    for p in patterns:
        for s in p.pattern or []:
            sizes[number[s]] += p.size
    total = share * sum(p.size for p in patterns)
    targets = share_out(sizes, [weights[k % len(weights)] for k in range(len(names))], total, copies)
    given = route([([number[s] for s in p.pattern or []], p.size) for p in patterns], [round(t) for t in targets], copies)

    taken = spark.createDataFrame(
        [(p.pattern, words // p.size if p.size else 1, words % p.size if p.size else 0,
          [(s, sizes[number[s]], float(targets[number[s]])) for s in p.pattern or []])
         for p, words in zip(patterns, given)],
        "pattern array<string>, copies int, more long, "
        "memberships array<struct<source: string, source_size: long, target: double>>")
    last = written(cuts(sized, taken, seed), "mix-cuts")
    plan = taken.join(F.broadcast(last), taken.pattern.eqNullSafe(last.pattern), "left").select(
        taken.pattern.alias("of"), "copies", "memberships", "last")
    more = (place(F.col("id"), seed) <= F.col("last")).cast("int")
    return rows.join(F.broadcast(plan), F.col("pattern").eqNullSafe(F.col("of"))).select("row.*", F.struct(
        "size", (F.col("copies") + F.coalesce(more, F.lit(0))).alias("copies"), "memberships").alias(result_column))
