"""Vocabulary sizes of folders from stored summaries of files."""

from pyspark.sql import functions as F

from rankfold.operators import vocabulary_sizes as vs
from rankfold.session import scratch_path
from tests import brute


def test_sizes_equal_counting_and_grow_file_by_file(spark, sf001, monkeypatch):
    files = spark.read.parquet(f"{sf001}/corpus_files.parquet")
    odd = spark.createDataFrame([("top.txt", "alone here alone"), ("/rooted/x", "two words"), ("a//b.txt", ""), ("none/c.txt", "")],
                                "path string, text string")
    files = files.select("path", "text").unionByName(odd)
    expected = {}
    for path, text in files.collect():
        tokens = brute.word_tokens(text)
        for folder in {path[:k] for k, char in enumerate(path) if char == "/"} | {""}:
            own = expected.setdefault(folder, [0, 0, set()])
            own[0], own[1] = own[0] + 1, own[1] + len(tokens)
            own[2] |= set(tokens)
    store = scratch_path(spark, "summaries")
    for part in range(3):  # each time all files so far are given
        summaries = vs.add_summaries(files.where(F.pmod(F.hash("path"), F.lit(3)) <= part), store)
    found = sorted(map(tuple, vs.folder_sizes(summaries).collect()))
    assert found == sorted((folder, n, tokens, len(distinct)) for folder, (n, tokens, distinct) in expected.items())
    monkeypatch.setattr(vs, "token_rows", None)  # nothing is left to be read
    assert vs.add_summaries(files, store).count() == files.count()


def test_error_of_large_vocabularies(spark):
    numbers = spark.range(200_000).select(F.concat(F.lit("f/"), F.col("id") % 40).alias("path"), F.hex(F.xxhash64("id")).alias("word"))
    files = numbers.groupBy("path").agg(F.array_join(F.collect_list("word"), " ").alias("text"))
    sizes = vs.folder_sizes(vs.add_summaries(files, scratch_path(spark, "summaries")))
    assert {row.folder: abs(row.n_distinct / 200_000 - 1) < 0.03 for row in sizes.collect()} == {"": True, "f": True}
