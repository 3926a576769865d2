"""Vector codes, token counts of beginnings, and the Merkle manifest against plain versions."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rankfold.llm import queries, token_counts
from rankfold.llm.merkle_manifest import address, fold_proof, nodes_in, prove_rows
from rankfold.llm.token_counts import SETTLED, WORD, PrefixCounter, longest_prefix, prefix_counts
from rankfold.llm.vector_codes import fit_codes, nearest_entries


def plain_codes(vectors, parts, entries, rounds, scale):
    """Codebooks, codes and errors by comparing every part with every entry."""
    points = [[[int(np.floor(float(x) * scale)) for x in part] for part in np.split(np.array(v), parts)] for _, v in vectors]
    books = [[list(point[p]) for point in points[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(books[p]))

    for _ in range(rounds):
        found = [[nearest(p, point[p])[1] for point in points] for p in range(parts)]
        for p in range(parts):
            for k in range(len(books[p])):
                if own := [point[p] for point, entry in zip(points, found[p]) if entry == k]:
                    books[p][k] = [sum(xs) // len(own) for xs in zip(*own)]
    last = [[nearest(p, point[p]) for p in range(parts)] for point in points]
    return books, [[k for _, k in row] for row in last], [sum(d for d, _ in row) for row in last]


def test_nearest_entries_equal_full_comparison():
    chance = np.random.default_rng(3)
    entries = chance.integers(-9, 9, (40, 3))
    entries[20:25] = entries[3]  # ties
    points = chance.integers(-12, 12, (500, 3))
    apart = ((points[:, None] - entries[None]) ** 2).sum(2)
    found, distance = nearest_entries(entries, points)
    assert (found == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def test_codes_equal_a_plain_version(spark):
    chance = np.random.default_rng(8)
    vectors = [(k, chance.normal(0, 0.3, 8).astype(np.float32).tolist()) for k in range(120)]
    vectors[30:40] = [(k, vectors[0][1]) for k in range(30, 40)]  # repeated vectors
    odd = [(-1, None), (-2, [None] + [0.5] * 7), (-3, [float("nan")] * 8), (-4, [float("-inf")] * 8), (900, []), (901, [1.0])]
    rows = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").withColumn("entries", F.lit("kept"))
    codes = fit_codes(rows.repartition(5), parts=4, entries=6, rounds=3, scale=64)
    found = {row.vec_id: row for row in rows.select("*", codes.encode(F.col("embedding")).alias("code")).collect()}
    books, entries, errors = plain_codes(vectors, 4, 6, 3, 64)
    assert codes.books.tolist() == books
    assert [found[k].code.entries for k in range(120)] == entries and [found[k].code.error for k in range(120)] == errors
    assert all(found[k].code is None and found[k].entries == "kept" for k, _ in odd)


def test_few_and_no_vectors_have_codes(spark):
    rows = spark.createDataFrame([(1, [1.0] * 8), (None, [2.0] * 8), (3, [1e30] * 8)], "vec_id long, embedding array<double>")
    codes = fit_codes(rows)
    assert rows.select(codes.encode(F.col("embedding")).error).collect() == [(0,)] * 3  # too large components are cut down
    none = fit_codes(rows.where("false"))
    assert none.books.size == 0 and rows.where("false").select(none.encode(F.col("embedding"))).isEmpty()


def test_embedding_codes_of_a_folder(spark, odd):
    rows = queries.embedding_codes(spark, odd).collect()
    table = [r for r in spark.read.parquet(f"{odd}/embeddings.parquet").orderBy("vec_id", "embedding").collect()
             if r.embedding is not None and all(x is not None and np.isfinite(x) for x in r.embedding)]
    books, entries, errors = plain_codes([(r.vec_id, r.embedding) for r in table], 8, 16, 6, 4096)
    labels = {}
    for row, error in zip(table, errors):
        labels[row.label] = labels.get(row.label, 0) + error
    digest = sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    expected = [(r.vec_id, "".join(f"{k:02x}" for k in own), error, labels[r.label], digest)
                for r, own, error in zip(table, entries, errors)]
    assert sorted(map(tuple, rows)) == sorted(expected)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


PARTS = ["a", "th", "the", " ", "  ", "\n", "\t", "'", "'re", "'ll", "'s", "1", "99", "é", "日本", "😀", "!", "==", "ing", "՘",
         "\x85", "\x1c", "don't", "\r\n", "ab" * 10, "<|endoftext|>", "<|endof"]


def test_counts_of_beginnings_equal_the_library(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    counter, library, chance = PrefixCounter(definition), Tokenizer.from_str(definition), random.Random(4)
    for _ in range(400):
        text = "".join(chance.choices(PARTS, k=chance.randrange(15)))
        plain = [len(library.encode(text[:end], add_special_tokens=False).ids) for end in range(len(text) + 1)]
        assert counter.counts([text])[0].tolist() == plain, text
    for text in ("x" * 30_000, "\n" * 5_000 + "x", "né" * 9_000):
        assert counter.counts([text])[0][-1] == len(library.encode(text, add_special_tokens=False).ids)


def test_texts_counted_together(tokenizer_file, monkeypatch):
    """Many texts at once, more words than are kept at hand, and words too long to be kept."""
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", 20)
    monkeypatch.setattr(token_counts, "TOGETHER", 300)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    counter, library, chance = PrefixCounter(definition), Tokenizer.from_str(definition), random.Random(8)
    texts = ["".join(chance.choices([*PARTS, "long" * 12], k=chance.randrange(30))) for _ in range(200)]
    groups = list(token_counts.batches(texts))
    assert sum(groups, []) == texts and all(len(group) == 1 or sum(map(len, group)) <= 300 for group in groups)
    found = [counts for group in groups for counts in counter.counts(group)]
    assert [counts[-1] for counts in found] == [len(library.encode(text, add_special_tokens=False).ids) for text in texts]
    assert [len(counts) for counts in found] == [len(text) + 1 for text in texts]
    assert counter.counts([]) == []


def test_settled_characters_are_cut_alike(tokenizer_file):
    cut = Tokenizer.from_file(tokenizer_file).pre_tokenizer.pre_tokenize_str
    settled = [chr(k) for k in range(0xD7FF) if SETTLED.fullmatch(chr(k))]
    for before in "a1!":
        text = "\n".join(before + char for char in settled)
        assert WORD.findall(text) == [text[start:end] for _, (start, end) in cut(text)]


def test_longest_beginning_within_a_budget(spark, tokenizer_file):
    texts = ["one two  three", "", None, "a<|endoftext|>b", "    deep"]
    rows = spark.createDataFrame([(text,) for text in texts], "text string")
    counted = rows.select("text", prefix_counts(spark, F.col("text"), tokenizer_file).alias("counts"))
    library = Tokenizer.from_file(tokenizer_file)
    for text, counts, kept in counted.select("*", longest_prefix(F.col("counts"), 2)).collect():
        text = text or ""
        plain = [len(library.encode(text[:end], add_special_tokens=False).ids) for end in range(len(text) + 1)]
        assert counts == plain and kept == max(k for k, count in enumerate(plain) if count <= 2)


def test_token_counts_of_a_folder(spark, odd, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    table = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    sizes = [len(library.encode(row.text or "", add_special_tokens=False).ids) for row in table]
    expected = [(row.doc_id, len((row.text or "").encode()), size, size > 512) for row, size in zip(table, sizes)]
    assert sorted(map(tuple, queries.document_token_counts(spark, odd).collect())) == sorted(expected)


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for every leaf the siblings on its way up as one string each side."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, k in zip(proofs, at):
            first = k // 8 * 8
            proof.append(("".join(nodes[first:k]), "".join(nodes[k + 1:first + 8])))
        nodes, at = [digest(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)], [k // 8 for k in at]
    return nodes[0], proofs


def test_addresses_are_a_permutation():
    for levels in range(1, 5):
        found = np.concatenate([address(levels, depth, np.arange(8 ** depth)) for depth in range(levels)])
        assert sorted(found) == list(range(nodes_in(levels)))


def test_proofs_equal_plain_trees(spark):
    # Trees of one node, of one block, of several blocks with a last run of one, and one without a name.
    sizes = {None: 9, "a": 1, "b": 8, "c": 65, "d": 513, "e": 1200, "é": 3}
    rows = [(tree, k, digest(str(tree), str(k))) for tree, size in sizes.items() for k in range(size)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "tree string, `the order` int, digest string").withColumn("at", F.lit(-1))
    found = prove_rows(table, F.col("tree"), F.col("the order"), F.col("digest"))
    found = found.withColumn("folded", fold_proof(F.col("digest"), F.col("proof"))).collect()
    trees = {tree: plain_tree([digest(str(tree), str(k)) for k in range(size)]) for tree, size in sizes.items()}
    order = sorted(sizes, key=lambda tree: (tree is not None, (tree or "").encode()))
    root, above = plain_tree([trees[tree][0] for tree in order])
    assert len(found) == len(rows)
    for row in found:
        own = trees[row.carried.tree]
        assert row.proof == own[1][row.carried["the order"]] + above[order.index(row.carried.tree)]
        assert (row.subroot, row.root, row.folded, row.carried["at"]) == (own[0], root, root, -1)


def test_one_row_and_none(spark):
    rows = spark.createDataFrame([(None, None, digest("x"))], "tree string, id int, digest string")
    one = prove_rows(rows, F.col("tree"), F.col("id"), F.col("digest")).first()
    assert (one.subroot, one.root, one.proof) == (digest("x"), digest("x"), [])
    assert prove_rows(rows.where("false"), F.col("tree"), F.col("id"), F.col("digest")).isEmpty()


def test_manifest_of_a_folder_notices_changes(spark, odd):
    from zlib import crc32

    def leaf(row, text):
        values = (row.doc_id, row.source, row.lang, row.n_chars, text)
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    table = spark.read.parquet(f"{odd}/documents.parquet").collect()
    found = queries.document_manifest(spark, odd).collect()
    leaves = {}
    for row in table:
        leaves.setdefault(row.lang, []).append((row.doc_id, leaf(row, row.text)))
    trees = {lang: plain_tree([own for _, own in sorted(rows)]) for lang, rows in leaves.items()}
    order = sorted(leaves, key=lambda lang: (lang is not None, (lang or "").encode()))
    root, above = plain_tree([trees[lang][0] for lang in order])
    proofs = sorted((doc_id, own, trees[lang][0], root, digest(*(a + b for a, b in proof + above[order.index(lang)])))
                    for lang, rows in leaves.items() for (doc_id, own), proof in zip(sorted(rows), trees[lang][1]))
    assert sorted(tuple(row)[:5] for row in found) == proofs
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = {leaf(row, row.text) for row in table if row.text and crc32(str(row.doc_id).encode()) % 3 == 0
               and row.text.translate(lower) != row.text}
    assert changed and all(row.verified == (row.leaf not in changed) == (row.folded_root == root) for row in found)
