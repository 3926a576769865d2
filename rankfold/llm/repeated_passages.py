"""Passages of a text that already stand in a document with a smaller id.

A passage is repeated if it can be covered by windows of 50 bytes that each
occur in an earlier document.  Looking up every window would mean as many rows
as there are bytes, so texts are first cut into stretches: consecutive windows
belong together as long as the smallest hash of the 16-byte strings inside them
stays the same.  That hash, the stretch's key, depends on what a window holds
alone, so equal windows always have equal keys:

1. Copies of a whole text are repeated as a whole and take no further part.
2. Keys that occur once rule out their stretches.  A bit map of bounded size
   tells which remain; where it errs, it lets too much pass.
3. Each task gets all stretches of its keys.  Those that an earlier document has
   as a whole are repeated.  The others are searched window by window, in
   batches by id: a batch is sorted into a suffix array, which is scanned against
   the arrays of earlier batches; two arrays of about equal size are merged into
   one, so their number stays logarithmic and every window is merged that often.

Where a passage that many documents share ends, each of them goes on in its own
way, so one key can have any number of distinct stretches.  Stretches of such
crowded keys are divided into their windows, each with its own hash as key: equal
windows still meet in one task, and different ones spread over all.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.llm.frames import small_side, written

#: Bytes of the strings whose smallest hash is a stretch's key.
GRAM = 16

#: Windows handled at a time, which bounds a task's memory whatever the length of a text.
BLOCK = 1 << 21

#: Bits in the map of shared keys for each of them, and at most; beyond that more stretches pass unneeded.
BITS_PER_KEY, MOST_BITS, PAGE_BITS = 12, 1 << 29, 1 << 20

#: Windows searched in one task, and in the first suffix array of a batch.
SHARE_WINDOWS, BATCH_WINDOWS = 2_000_000, 1 << 18

#: A key with more windows than this is crowded; so many are divided at a time.
CROWDED_WINDOWS, DIVIDED_WINDOWS = 1 << 18, 1 << 16

#: Stretches a task remembers in order to send each on once; beyond that it starts afresh.
KNOWN_STRETCHES = 500_000

MIX, LAST = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every string of ``GRAM`` bytes, built from hashes of half the length."""
    hashes, length = data.astype(np.uint64) + np.uint64(1), 1
    while length < GRAM:
        hashes = hashes[:-length] * MIX + hashes[length:]
        hashes ^= hashes >> np.uint64(29)
        length *= 2
    hashes *= LAST
    return hashes ^ (hashes >> np.uint64(32))


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    length = 1
    while 2 * length <= width:
        values, length = np.minimum(values[:-length], values[length:]), 2 * length
    return np.minimum(values[:length - width], values[width - length:]) if length < width else values


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each begins; the last entry is the end."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data, offsets


def stretches(texts: pa.Array, window: int):
    """Blocks of stretches: text number, first byte in the whole array, length, and key of each."""
    data, offsets = text_bytes(texts)
    for first in range(int(offsets[0]), int(offsets[-1]) - window + 1, BLOCK):
        part = data[first:min(first + BLOCK + window - 1, int(offsets[-1]))]
        keys = smallest_in_windows(gram_hashes(part), window - GRAM + 1)
        starts = np.arange(first, first + len(keys))
        text = np.searchsorted(offsets, starts, "right") - 1
        whole = starts + window <= offsets[text + 1]
        keys, starts, text = keys[whole], starts[whole], text[whole]
        if len(keys):
            begins = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])])
            ends = np.r_[begins[1:], len(keys)] - 1
            yield text[begins], starts[begins], starts[ends] - starts[begins] + window, keys[begins].view(np.int64)


def shared_keys(texts: DataFrame, window: int) -> DataFrame:
    """``key`` and number of ``windows`` of keys that more than one text has; a few more where a text spans blocks."""
    def distinct(batches):
        for batch in batches:
            for text, _, length, keys in stretches(batch.column(0), window):
                order = np.lexsort((text, keys))
                text, keys, windows = text[order], keys[order], length[order] - window + 1
                first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
                last = np.r_[first[1:], len(keys)] - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[first]), pa.array(1 + (text[first] != text[last])), pa.array(np.add.reduceat(windows, first))],
                    ["key", "texts", "windows"])

    rows = texts.select("text").mapInArrow(distinct, "key long, texts long, windows long")
    return rows.groupBy("key").agg(F.sum("texts").alias("texts"), F.sum("windows").alias("windows")).where(
        "texts > 1").select("key", "windows")


def key_map(keys: DataFrame) -> np.ndarray:
    """A bit map with a one at ``key mod size`` for every key; at most ``MOST_BITS`` long."""
    size = min(MOST_BITS, max(PAGE_BITS, 1 << math.ceil(math.log2(1 + BITS_PER_KEY * keys.count()))))

    def page(table: pa.Table) -> pa.Table:
        bits = np.zeros(PAGE_BITS, bool)
        bits[table.column("place").to_numpy() % PAGE_BITS] = True
        return pa.table({"page": table.column("page")[:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    places = keys.select(F.pmod("key", F.lit(size)).alias("place")).distinct()
    pages = places.withColumn("page", F.floor(F.col("place") / PAGE_BITS)).groupBy("page").applyInArrow(
        page, "page long, bits binary")
    found = np.zeros(size // 8, np.uint8)
    for row in pages.toLocalIterator():
        found[row.page * PAGE_BITS // 8:(row.page + 1) * PAGE_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return found


def met_before(seen: dict, names: list, owners: list) -> np.ndarray:
    """Which of ``names`` are in ``seen`` with a smaller owner; the others are entered with theirs."""
    found = np.zeros(len(names), bool)
    for k, (name, owner) in enumerate(zip(names, owners)):
        if (first := seen.get(name)) is not None and first < owner:
            found[k] = True
        else:
            seen[name] = owner
    return found


def divided(passages: list[bytes], owners: list, seen: dict, window: int):
    """The windows of ``passages``: passage number, offset, length, key, code, and bytes of each.

    Bytes are None where ``seen`` has the window with a smaller owner; neighbours of that kind, and equal neighbours, are
    given as one.
    """
    counts = np.array([len(passage) - window + 1 for passage in passages])
    row = np.repeat(np.arange(len(passages)), counts)
    shift = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    windows = [passage[k:k + window] for passage in passages for k in range(len(passage) - window + 1)]
    names = [xxhash.xxh3_128_digest(own) for own in windows]
    sure = met_before(seen, names, [owners[k] for k in row.tolist()])
    hashes = np.frombuffer(b"".join(names), np.int64).reshape(-1, 2)
    alike = (sure[1:] & sure[:-1]) | ((hashes[1:] == hashes[:-1]).all(1) & (sure[1:] == sure[:-1]))
    begins = np.flatnonzero(np.r_[True, ~alike | (row[1:] != row[:-1])])
    lengths = np.diff(np.r_[begins, len(row)]) + window - 1
    return (row[begins], shift[begins], lengths, hashes[begins, 0], hashes[begins, 1],
            [None if sure[k] else windows[k] for k in begins.tolist()])


def candidate_stretches(texts: DataFrame, bits: np.ndarray, crowded: np.ndarray, window: int) -> DataFrame:
    """``id``, ``version``, ``start``, ``length``, ``key``, ``code`` and ``passage`` of stretches whose key may be shared.

    ``passage`` is null where the same task has met the stretch with a smaller id: such a stretch is surely repeated, and
    a passage that many documents share is sent on once for each task at most, or little more.  Stretches whose key is
    among the ``crowded`` are divided into windows, for which the same holds.
    """
    kind = texts.schema["id"].dataType.simpleString()

    def cut(batches):
        seen = {}
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column(0)))  # what is met later has a larger id
            data, offsets = text_bytes(batch.column(2))
            ids = batch.column(0).to_pylist()

            def rows(text, start, length, keys, codes, passages):
                at = pa.array(text)
                return pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), pa.array(start - offsets[text]), pa.array(length),
                     pa.array(keys), pa.array(codes, pa.int64()), pa.array(passages, pa.binary())],
                    ["id", "version", "start", "length", "key", "code", "passage"])

            for text, start, length, keys in stretches(batch.column(2), window):
                place = keys % (8 * len(bits))
                kept = bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1 == 1
                text, start, length, keys = text[kept], start[kept], length[kept], keys[kept]
                passages = [data[a:b].tobytes() for a, b in zip(start.tolist(), (start + length).tolist())]
                codes = np.array([xxhash.xxh3_64_intdigest(passage) >> 1 for passage in passages], np.int64)
                if len(seen) > KNOWN_STRETCHES:
                    seen = {}
                sure = met_before(seen, list(zip(keys.tolist(), codes.tolist())), [ids[k] for k in text.tolist()])
                apart = ~sure & np.isin(keys, crowded)
                whole = np.flatnonzero(~apart)
                yield rows(text[whole], start[whole], length[whole], keys[whole], codes[whole],
                           [None if sure[k] else passages[k] for k in whole.tolist()])
                apart = np.flatnonzero(apart)
                part = np.cumsum(length[apart] - window + 1) // DIVIDED_WINDOWS
                for own in np.split(apart, np.flatnonzero(np.diff(part)) + 1) if len(apart) else ():
                    if len(seen) > KNOWN_STRETCHES:
                        seen = {}
                    row, shift, *columns = divided([passages[k] for k in own.tolist()], [ids[k] for k in text[own].tolist()],
                                                   seen, window)
                    yield rows(text[own[row]], start[own[row]] + shift, *columns)

    return texts.select("id", "version", "text").mapInArrow(
        cut, f"id {kind}, version long, start long, length long, key long, code long, passage binary")


def earlier_windows(windows: np.ndarray, owners: np.ndarray, batch_windows: int = BATCH_WINDOWS) -> np.ndarray:
    """Which ``windows`` (fixed-length byte strings) also belong to a smaller owner; ``owners`` ascend."""
    found, levels = np.zeros(len(windows), bool), []
    for first in range(0, len(windows), batch_windows):
        part = slice(first, first + batch_windows)
        order = np.argsort(windows[part], kind="stable") + first
        suffixes, own = windows[order], owners[order]
        begins = np.flatnonzero(np.r_[True, suffixes[1:] != suffixes[:-1]])
        array = suffixes[begins], own[begins]  # the smallest owner of each window
        for known, smallest in [*levels, array]:
            at = np.minimum(np.searchsorted(known, suffixes), len(known) - 1)
            found[order] |= (known[at] == suffixes) & (smallest[at] < own)
        levels.append(array)
        while len(levels) > 1 and len(levels[-2][0]) < 2 * len(levels[-1][0]):
            (known, smallest), (suffixes, own) = levels[-2:]
            new = known[np.minimum(np.searchsorted(known, suffixes), len(known) - 1)] != suffixes
            at = np.searchsorted(known, suffixes[new])
            levels[-2:] = [(np.insert(known, at, suffixes[new]), np.insert(smallest, at, own[new]))]
    return found


def search_share(table: pa.Table, window: int) -> pa.Table:
    """Start and length, by id, of what is repeated in the stretches of one share of the keys."""
    columns = ["id", "version", "start", "length"]
    sure = table.column("passage").is_null()
    known, table = table.filter(sure).select(columns), table.filter(pc.invert(sure)).sort_by([("id", "ascending")])
    ids = table.column("id").combine_chunks().to_numpy(zero_copy_only=False)
    owner = np.cumsum(np.r_[False, ids[1:] != ids[:-1]][:len(ids)])
    _, key = np.unique(table.column("key").to_numpy(), return_inverse=True)
    codes = table.column("code").to_numpy()
    order = np.lexsort((owner, codes, key))
    begins = np.r_[True, (np.diff(key[order]) != 0) | (np.diff(codes[order]) != 0)][:len(order)]
    first = np.empty(len(order), np.int64)
    first[order] = owner[order][np.flatnonzero(begins)[np.cumsum(begins) - 1]]
    whole = table.filter(pa.array(first < owner)).select(columns)
    rivals = np.bincount(key, np.bincount(order, begins, len(order)))  # distinct stretches of each key
    left = (first == owner) & (rivals[key] > 1)
    return pa.concat_tables([known, whole, search_windows(table.filter(pa.array(left)), owner[left], window).select(columns)])


def search_windows(table: pa.Table, owner: np.ndarray, window: int) -> pa.Table:
    """What is repeated inside the stretches of ``table``, each of which no smaller ``owner`` has as a whole."""
    passages = table.column("passage").to_pylist()
    lengths = np.fromiter(map(len, passages), np.int64, len(passages))
    begins = np.cumsum(lengths) - lengths
    counts = lengths - window + 1
    row = np.repeat(np.arange(len(passages)), counts)
    shift = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    if not len(row):
        return table
    windows = np.ones((len(row), window + 1), np.uint8)  # the last byte keeps trailing zeros
    windows[:, :window] = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(b"".join(passages), np.uint8), window)[begins[row] + shift]
    found = np.flatnonzero(earlier_windows(windows.view(f"S{window + 1}").ravel(), owner[row]))
    first = np.flatnonzero(np.r_[True, (np.diff(found) != 1) | (np.diff(row[found]) != 0)][:len(found)])
    last = np.r_[first[1:], len(found)][:len(first)] - 1
    at = row[found[first]]
    return pa.table([table.column("id").take(pa.array(at)), table.column("version").take(pa.array(at)),
                     pa.array(table.column("start").to_numpy()[at] + shift[found[first]]),
                     pa.array(found[last] - found[first] + window)], ["id", "version", "start", "length"])


def repeated_spans(texts: DataFrame, window: int) -> DataFrame:
    """``id``, ``version``, ``start`` and ``length`` of repeated stretches of ``texts``; they may overlap."""
    kind = texts.schema["id"].dataType.simpleString()
    names = written(texts.where("id is not null").select(
        "id", "version", F.xxhash64(F.lit(1), "text").alias("check"), F.octet_length("text").cast("long").alias("length")),
        "text-names")
    firsts = names.groupBy("version", "check").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = written(names.join(firsts, ["version", "check"]).where("first < id").select(
        "id", "version", F.lit(0).cast("long").alias("start"), "length"), "copies")
    texts = texts.where("id is not null").join(small_side(copies.select("id", "version")), ["id", "version"], "left_anti")

    keys = written(shared_keys(texts, window), "shared-passage-keys")
    shares = max(1, math.ceil((keys.agg(F.sum("windows")).first()[0] or 0) / SHARE_WINDOWS))
    crowded = np.array([row.key for row in keys.where(F.col("windows") > CROWDED_WINDOWS).collect()], np.int64)
    inside = candidate_stretches(texts, key_map(keys), crowded, window)
    sure = F.col("passage").isNull()
    inside = inside.groupBy(F.pmod(F.when(sure, F.xxhash64("id", "start")).otherwise(F.xxhash64("key")), F.lit(shares)))
    return copies.where(F.col("length") >= window).unionByName(inside.applyInArrow(
        lambda table: search_share(table, window), f"id {kind}, version long, start long, length long"))


def cut_out(text: str | None, spans: list[dict] | None) -> tuple[int, int, int, bytes]:
    """Bytes of ``text``, bytes and runs removed, and what remains."""
    data, kept, end, runs, removed = (text or "").encode(), [], 0, 0, 0
    for start, stop in sorted((span["start"], span["start"] + span["length"]) for span in spans or ()):
        if start > end or not runs:
            kept.append(data[end:start])
            runs += 1
            removed += stop - start
            end = stop
        elif stop > end:
            removed += stop - end
            end = stop
    return len(data), removed, runs, b"".join([*kept, data[end:]])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 50,
                   result_column: str = "repeats") -> DataFrame:
    """``docs`` with a struct in ``result_column``: ``n_bytes``, ``n_removed``, ``n_spans``, and the bytes ``kept``.

    A byte is removed if a string of ``window`` bytes (UTF-8) that covers it also starts in a document with a smaller id.
    Strings are judged on the texts as given, not on what is left of them, and never cross documents.  ``kept`` may end
    or begin inside a character.  A null text counts as empty.  Rows that repeat an id do not repeat each other; rows
    without an id neither lose text nor cost others any.  A column of ``docs`` that has the name ``result_column`` is
    replaced.
    """
    if window < 2 * GRAM:
        raise ValueError(f"window must be {2 * GRAM} bytes or more")
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    spans = written(repeated_spans(texts, window).groupBy("id", "version").agg(
        F.collect_set(F.struct("start", "length")).alias("spans")), "repeated-spans")

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
        rows = [cut_out(text.as_py(), own.as_py()) for text, own in zip(texts, lists)]
        columns = list(zip(*rows)) or [(), (), (), ()]
        return pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                                          ["n_bytes", "n_removed", "n_spans", "kept"])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c != result_column]).alias("row"),
                       docs[id_column].alias("id"), F.xxhash64(text).alias("version"))
    return rows.join(spans, ["id", "version"], "left").select(
        "row", cut(F.col("row").getField(text_column), F.col("spans")).alias("cut")).select(
        "row.*", F.col("cut").alias(result_column))
