"""The stages of the corpus pipeline on small rows whose columns have the names that its operators use."""

import os

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline

WORDS = "the house and garden were quiet that morning when nobody walked along through street until noon".split()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, " ".join(WORDS[(k * step) % len(WORDS)] + str(k * step % 7) for step in range(1, 60)), "en", f"s{k % 2}", 1)
            for k in range(40)]
    rows += [(50, rows[3][1], "en", "s1", 1), (51, rows[4][1] + " end", None, "s0", 1), (52, None, "en", None, 0), (53, "12 !", None, "s1", 4)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name in ("copy", "mix", "duplicate", "row", "found"):
        table = table.withColumn(name, F.concat(F.lit(name), F.col("doc_id")))
    return table


def test_stages_keep_rows_as_they_were(spark, docs):
    found, kept = docs, {row.doc_id: row for row in docs.collect()}
    dropped = {"language identification": {52, 53}, "exact duplicates": {3}, "near duplicates": {51}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, found, None)
        assert found.columns == docs.columns
        rows = found.collect()
        kept = {k: row for k, row in kept.items() if k not in dropped.get(name, ())}
        if name == "source mixing":
            assert {row.doc_id for row in rows} <= kept.keys() and max(map(rows.count, rows)) == 2
        else:
            assert sorted(row.doc_id for row in rows) == sorted(kept)
        assert all(row == kept[row.doc_id] or kept[row.doc_id].lang is None for row in rows)


def test_a_run_over_a_folder(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = {row.doc_id: row.text for row in docs.collect()}
    assert rows and not {3, 51, 52, 53} & {row.doc_id for row in rows}
    assert all(model.decode(row.piece_ids) == texts[row.doc_id] and row.n_pieces == len(row.piece_ids) for row in rows)
