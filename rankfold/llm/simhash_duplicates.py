"""Near-duplicates: documents whose SimHash fingerprints differ in few bits.

The 64 bits of a fingerprint are cut into segments that form a ring.  If two
fingerprints differ in at most ``d`` bits, then on some segment a chain starts
along which the differences never exceed their share of ``d``: after ``l`` of
``m`` segments at most ``l * d / m``, rounded down.  For 16 segments and three
bits, the first 5 segments of the chain are equal, the first 10 differ in at
most one bit and the first 15 in at most two.

The equal start, together with the equal half of the stretch that may differ in
one bit, is an exact key to join on.  Fingerprints under one key are compared
along the chain first and in full last.  A key shared by too many of them is
made longer: what remains may differ in ``d`` bits, so of ``d + 1`` parts one
is equal.  That way no group is ever too large for a task, and none is cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.llm.components import smallest_reachable
from rankfold.llm.frames import TEXT_BATCH, set_batch_rows, small_side, written

BITS = 64
SEGMENTS = 16
HASH_SEED = 42

#: Most fingerprints that are compared with each other inside one task.
GROUP_LIMIT = 2048

#: Shingles hashed at a time, so that a very long text needs no more memory.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of ``text`` as a signed 64-bit number; zero for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - last], ends[last:]
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(starts), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """``id`` and ``fingerprint`` of every row of ``docs``."""
    def add(batches):
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["id", "fingerprint"])

    set_batch_rows(docs.sparkSession, TEXT_BATCH)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(add, f"id {texts.schema['id'].dataType.simpleString()}, fingerprint long")


def ring_mask(first_bit: int, bits: int) -> int:
    """A mask of ``bits`` bits from ``first_bit`` on, counted round the ring."""
    return sum(1 << ((first_bit + k) % BITS) for k in range(bits))


def chain_budgets(start: int, max_bits: int, segments: int) -> list[tuple[int, int]]:
    """For the chain from segment ``start``: masks of its longest prefixes and the differences allowed in each."""
    width = BITS // segments
    longest = {length * max_bits // segments: length for length in range(1, segments + 1)}
    return [(ring_mask(start * width, length * width), allowed) for allowed, length in longest.items()]


def key_masks(max_bits: int, segments: int) -> list[int]:
    """The bits of the exact keys; keys ``n * start`` to ``n * start + n - 1`` belong to the chain from ``start``."""
    masks, width = [], BITS // segments
    for start in range(segments):
        lengths = [bin(mask).count("1") for mask, _ in chain_budgets(start, max_bits, segments)]
        equal, rest = lengths[0], (lengths + [lengths[0]])[1] - lengths[0]
        for first, last in ((0, rest // 2), (rest // 2, rest)):
            masks.append(ring_mask(start * width, equal) | ring_mask(start * width + equal + first, last - first))
    return masks


def longer_masks(masks: list[int], max_bits: int) -> list[int]:
    """For every mask ``max_bits + 1`` longer ones; together they add all bits that it lacks."""
    longer = []
    for mask in masks:
        free = [bit for bit in range(BITS) if not mask >> bit & 1]
        longer += [mask | sum(1 << int(bit) for bit in part) for part in np.array_split(free, max_bits + 1)]
    return longer


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def spanning_links(nodes: np.ndarray, prints: np.ndarray, budgets: list[tuple[int, int]]) -> list[tuple]:
    """Links that join what the chain of ``budgets`` links directly or through others; never all pairs."""
    links, masks = [], [(np.uint64(mask), allowed) for mask, allowed in budgets]
    while len(nodes) > 1:
        reached, nodes, prints = [(nodes[0], prints[0])], nodes[1:], prints[1:]
        while reached and len(nodes):
            node, own = reached.pop()
            differ = prints ^ own
            near = np.ones(len(nodes), bool)
            for mask, allowed in masks:
                near &= np.bitwise_count(differ & mask) <= allowed
            if near.any():
                links += [(node, other) for other in nodes[near]]
                reached += zip(nodes[near], prints[near])
                nodes, prints = nodes[~near], prints[~near]
    return links


def link_fingerprints(nodes: DataFrame, max_bits: int, segments: int = SEGMENTS,
                      group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links (``a``, ``b``) that connect all ``nodes`` (``node``, distinct ``fingerprint``) up to ``max_bits`` apart."""
    budgets = [chain_budgets(start, max_bits, segments) for start in range(segments)]
    masks = key_masks(max_bits, segments)
    kind = nodes.schema["node"].dataType.simpleString()
    entries = nodes.select("node", "fingerprint", F.explode(F.sequence(F.lit(0), F.lit(len(masks) - 1))).alias("slot"))
    found = None
    while entries is not None:
        slots_per_chain = len(masks) // segments

        def link(batches, per=slots_per_chain):
            for batch in batches:
                pairs = [pair for slot, group in zip(batch.column(0).to_pylist(), batch.column(1))
                         for pair in spanning_links(
                             group.values.field(0).to_numpy(zero_copy_only=False),
                             group.values.field(1).to_numpy(zero_copy_only=False).view(np.uint64),
                             budgets[slot // per])]
                a, b = zip(*pairs) if pairs else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(a, batch.schema.field(1).type.value_type.field(0).type),
                                                  pa.array(b, batch.schema.field(1).type.value_type.field(0).type)],
                                                 ["a", "b"])

        mask = F.element_at(F.lit([signed(m) for m in masks]), F.col("slot") + 1)
        keyed = entries.withColumn("value", F.col("fingerprint").bitwiseAND(mask))
        shared = written(keyed.groupBy("slot", "value").agg(F.count("*").alias("n")).where("n > 1"), "shared-keys")
        groups = (keyed.join(small_side(shared.where(F.col("n") <= group_limit).select("slot", "value")),
                             ["slot", "value"])
                  .groupBy("slot", "value").agg(F.collect_list(F.struct("node", "fingerprint")).alias("members")))
        links = groups.select("slot", "members").mapInArrow(link, f"a {kind}, b {kind}")
        found = links if found is None else found.unionByName(links)
        crowded = shared.where(F.col("n") > group_limit).select("slot", "value")
        if crowded.isEmpty():
            entries = None
        else:
            masks, parts = longer_masks(masks, max_bits), max_bits + 1
            entries = keyed.join(crowded, ["slot", "value"]).select("node", "fingerprint", F.explode(F.sequence(
                F.col("slot") * parts, F.col("slot") * parts + max_bits)).alias("slot"))
    return found


def near_duplicate_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                              shingle_words: int = 5, max_bits: int = 3) -> DataFrame:
    """One row for each row of ``docs``: its id, ``fingerprint`` (signed 64-bit) and ``component_id``.

    Words are separated by spaces and the controls 9 to 13; ASCII capitals count as small letters.  A text of fewer
    words than a shingle is one shingle.  A null, empty or blank text has fingerprint zero and is linked like any other.
    ``component_id`` is the smallest id that can be reached over fingerprints at most ``max_bits`` apart, the row's own
    included; rows that repeat an id count as one document.  Null ids are passed over when the
    smallest id is chosen; if no row of that fingerprint has an id, ``component_id`` is null.
    """
    prints = written(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    nodes = written(prints.groupBy("fingerprint").agg(F.min("id").alias("node")), "distinct-fingerprints")
    components = smallest_reachable(link_fingerprints(nodes.where("node is not null"), max_bits))
    classes = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
