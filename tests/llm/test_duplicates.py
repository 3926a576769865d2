"""Exact and near-duplicate operators against plain versions on small rows."""

import hashlib
import itertools

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rankfold.llm import exact_duplicates, repeated_passages
from rankfold.llm.exact_duplicates import build_index, mark_duplicates
from rankfold.llm.repeated_passages import earlier_windows, remove_repeats
from rankfold.llm.simhash_duplicates import (chain_budgets, key_masks, link_fingerprints, longer_masks,
                                             near_duplicate_components)
from rankfold.llm.components import smallest_reachable

ODD_TEXTS = ["same text", "same text", None, "", "other", "same text", "é" * 40_000, "x", None, " \t "]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Repeated texts, nulls, an empty and a long text, a null id, and columns named like the operators' own."""
    rows = [(k, text, "a", k) for k, text in enumerate(ODD_TEXTS)] + [(None, "other", "b", 0), (3, "", "c", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, id long")


def test_exact_duplicates_odd_rows(odd_docs):
    rows = odd_docs.collect()
    found = mark_duplicates(odd_docs, bucket_entries=2).collect()
    assert len(found) == len(rows) and found[0].asDict().keys() == {"doc_id", "text", "key", "id", "duplicate"}
    for row in found:
        equal = [r.doc_id for r in rows if (r.text or "") == (row.text or "")]
        keep = max((k for k in equal if k is not None), default=None)
        assert row.duplicate.asDict() == {
            "keep_id": keep, "group_size": len(equal), "kept": row.doc_id == keep,
            "text_sha256": hashlib.sha256((row.text or "").encode()).hexdigest()}


def test_texts_that_share_a_key_are_told_apart(odd_docs):
    one_key = mark_duplicates(odd_docs, key=F.lit(5)).orderBy("doc_id", "key").select("doc_id", "duplicate").collect()
    assert one_key == mark_duplicates(odd_docs).orderBy("doc_id", "key").select("doc_id", "duplicate").collect()


def test_full_buckets_are_split(spark):
    keys = spark.range(500).select(F.xxhash64("id").alias("key"))
    sizes = build_index(keys, 20).groupBy("bucket", "depth").count().collect()
    assert sum(row["count"] for row in sizes) == 500 and max(row["count"] for row in sizes) <= 20


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_copies_of_one_text_are_divided_into_pages(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(exact_duplicates, "BROADCAST_ROWS", broadcast_rows)
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "copied").otherwise(
        F.concat(F.lit("own "), "id")).alias("text"))
    index = build_index(docs.select(F.xxhash64("text").alias("key")), 20)
    assert [row.pages for row in index.where("rows > 1").collect()] == [10]
    found = mark_duplicates(docs, bucket_entries=20).select("doc_id", "duplicate.*").collect()
    assert len(found) == 300
    for row in found:
        assert (row.keep_id, row.group_size) == ((299, 200) if row.doc_id % 3 else (row.doc_id, 1))


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(values, distance):
    """The smallest position reachable from each, by repeated passes over all pairs."""
    label = list(range(len(values)))
    for _ in values:
        for a, b in itertools.combinations(range(len(values)), 2):
            if bin(values[a] ^ values[b]).count("1") <= distance:
                label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_duplicates_odd_rows(odd_docs):
    docs = odd_docs.where("doc_id is not null and key = 'a'")
    found = {row.doc_id: row for row in near_duplicate_components(docs, shingle_words=3).collect()}
    prints = [plain_fingerprint(text) for text in ODD_TEXTS]
    assert [found[k].fingerprint % (1 << 64) for k in range(len(prints))] == prints
    assert [found[k].component_id for k in range(len(prints))] == plain_components(prints, 3)


@pytest.mark.parametrize("group_limit", [2048, 5])
def test_links_join_all_close_fingerprints(spark, group_limit):
    """Chains of fingerprints that differ in one to four bits; with a small limit, shared keys have to grow."""
    random = np.random.default_rng(3)
    values = [int(v) for v in random.integers(0, 1 << 63, 12)]
    for _ in range(60):
        value = values[random.integers(len(values))]
        for bit in random.choice(64, random.integers(1, 5), replace=False):
            value ^= 1 << int(bit)
        values.append(value)
    values = list(dict.fromkeys(values))
    nodes = spark.createDataFrame([(k, v - (1 << 64) if v >> 63 else v) for k, v in enumerate(values)],
                                  "node long, fingerprint long")
    found = {r.node: r.component for r in smallest_reachable(link_fingerprints(nodes, 3, group_limit=group_limit)).collect()}
    assert [found.get(k, k) for k in range(len(values))] == plain_components(values, 3)


def test_every_close_pair_shares_a_key_along_an_allowed_chain():
    random = np.random.default_rng(5)
    masks = key_masks(3, 16)
    for _ in range(300):
        differ = sum(1 << int(bit) for bit in random.choice(64, random.integers(1, 4), replace=False))
        starts = [start for start in range(16) if all(
            bin(differ & mask).count("1") <= allowed for mask, allowed in chain_budgets(start, 3, 16))]
        assert any(not differ & masks[2 * start + half] for start in starts for half in (0, 1))
        assert all(any(not differ & m for m in longer_masks([masks[2 * s + h]], 3))
                   for s in starts for h in (0, 1) if not differ & masks[2 * s + h])


def plain_removal(texts, window):
    """What is left of each text, by looking up every window."""
    first = {}
    for k, text in enumerate(texts):
        for at in range(len(text) - window + 1):
            first.setdefault(text[at:at + window], k)
    kept = []
    for k, text in enumerate(texts):
        gone = {p for at in range(len(text) - window + 1) if first[text[at:at + window]] < k for p in range(at, at + window)}
        kept.append((len(gone), bytes(byte for p, byte in enumerate(text) if p not in gone)))
    return kept


@pytest.mark.parametrize("crowded_windows", [repeated_passages.CROWDED_WINDOWS, 60, 0])
def test_repeated_passages_equal_plain_removal(spark, monkeypatch, crowded_windows):
    monkeypatch.setattr(repeated_passages, "CROWDED_WINDOWS", crowded_windows)
    random = np.random.default_rng(11)
    passages = ["".join(random.choice(list("abé \n"), 90)) for _ in range(6)]
    texts = ["".join(passages[random.integers(6)][random.integers(30):] + "".join(random.choice(list("xyz"), 9))
                     for _ in range(4)) for _ in range(40)] + ["a" * 300, "a" * 120, "", None, passages[0], passages[0]]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, start int").repartition(3)
    found = remove_repeats(docs).orderBy("doc_id").collect()
    plain = plain_removal([(t or "").encode() for t in texts], 50)
    assert [(row.repeats.n_removed, bytes(row.repeats.kept)) for row in found] == plain


def test_no_task_searches_all_ends_of_a_shared_passage(spark, monkeypatch, tmp_path):
    """Every document goes on in its own way after the same passage."""
    monkeypatch.setattr(repeated_passages, "CROWDED_WINDOWS", 500)
    monkeypatch.setattr(repeated_passages, "SHARE_WINDOWS", 500)
    search = repeated_passages.search_share

    def noted(table, window):
        passages = [p for p in table.column("passage").to_pylist() if p is not None]
        with open(tmp_path / "windows", "a") as file:
            file.write(f"{sum(len(p) - window + 1 for p in passages)}\n")
        return search(table, window)

    monkeypatch.setattr(repeated_passages, "search_share", noted)
    random = np.random.default_rng(6)
    shared = "".join(random.choice(list("abcdefgh"), 80))
    texts = [shared + "".join(random.choice(list("stuvwxyz"), 60)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = remove_repeats(docs).orderBy("doc_id").collect()
    assert [(r.repeats.n_removed, bytes(r.repeats.kept)) for r in found] == plain_removal([t.encode() for t in texts], 50)
    assert max(map(int, (tmp_path / "windows").read_text().split())) < 1500


def test_merged_suffix_arrays_find_what_one_finds():
    random = np.random.default_rng(2)
    windows = random.integers(97, 100, (3000, 6)).astype(np.uint8).view("S6").ravel()
    owners = np.sort(random.integers(0, 200, 3000))
    first = {}
    for window, owner in zip(windows, owners):
        first.setdefault(window, owner)
    expected = [first[window] < owner for window, owner in zip(windows, owners)]
    assert earlier_windows(windows, owners, batch_windows=70).tolist() == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert mark_duplicates(docs).isEmpty() and near_duplicate_components(docs).isEmpty() and remove_repeats(docs).isEmpty()
