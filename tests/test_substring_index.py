"""Searches through the substring index against a scan."""

from pyspark.sql import functions as F

from rankfold.operators import substring_index as si
from rankfold.plans import feedback_jobs
from rankfold.session import scratch_path


def test_searches_find_the_rows_of_a_scan(spark, odd, monkeypatch):
    monkeypatch.setattr(si, "PAGE_TEXTS", 20)
    rows = feedback_jobs.load_feedback(spark, odd).select("row_id", "doc_text")
    extra = spark.createDataFrame([(-1, "ab"), (-2, ""), (-3, "aaab"), (-4, "abcbca"), (-5, "señal 😀 fin"), (-6, None)], rows.schema)
    rows, folder = rows.unionByName(extra), scratch_path(spark, "index")
    si.build_index(rows, "doc_text", folder)
    texts = rows.select("doc_text").distinct().count() - 1
    for needle in ("aceite", "abca", "aaa", "ab", "", "ñal 😀", "no such text", "El "):
        plain = rows.filter(F.col("doc_text").contains(needle)).select("row_id").collect()
        assert sorted(si.find_rows(spark, folder, needle).collect()) == sorted(plain), needle
    assert si.candidates(spark, folder, "señal").count() < texts / 10


def test_indexed_search_equals_the_filter(spark, sf001):
    found, plain = (job(spark, sf001).collect() for job in (feedback_jobs.indexed_text_search, feedback_jobs.text_contains_filter))
    assert sorted(found) == sorted(plain) and plain
