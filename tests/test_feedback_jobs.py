import datetime as dt

import pytest
from pyspark.sql import functions as F
from rankfold.plans import feedback_jobs as fj
from rankfold.plans import feedback_sql as sql
from rankfold.sources.tables import FEEDBACK_SCHEMA
from tests.oracle import assert_same_rows

D = dt.datetime


def _small_log(spark):
    rows = [
        (0, "a", "q1", 10, "d1", 0.9, 1, D(2024, 1, 3)),
        (1, "a", "q1", 11, "d2", 0.5, 2, D(2024, 1, 1)),
        (2, "a", "q1", 12, "d1", 0.4, 1, D(2024, 1, 2)),
        (3, "b", "q1", 10, "d1", 0.9, -1, D(2024, 1, 1)),
        (4, "a", "q1", 13, "d3", 0.8, 0, D(2024, 1, 1)),
        (5, "a", "q2", 13, "d3", 0.7, None, D(2024, 1, 1)),
        (6, "a", "q1", 14, "d4", 0.6, 3, D(2024, 1, 1)),
    ]
    return spark.createDataFrame(rows, FEEDBACK_SCHEMA)


@pytest.mark.parametrize("job,query", [
    ("feedback_judgments", sql.JUDGMENTS_SQL),
    ("baseline_ndcg_report", sql.BASELINE_NDCG_REPORT_SQL),
    ("query_judgments", sql.QUERY_JUDGMENTS_SQL),
    ("query_vote_totals", sql.QUERY_VOTE_TOTALS_SQL),
    ("rater_agreement", sql.RATER_AGREEMENT_SQL),
    ("feedback_rows_page", sql.FEEDBACK_ROWS_PAGE_SQL),
    ("text_contains_filter", sql.TEXT_CONTAINS_FILTER_SQL),
    ("feedback_ingest_validate", sql.FEEDBACK_INGEST_VALIDATE_SQL),
    ("judgments_csv_handoff", sql.JUDGMENTS_CSV_HANDOFF_SQL),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_reference_sql(spark, request, folder, job, query):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(fj, job)(spark, data_dir), data_dir, query)


def test_split_is_stable_and_whole(spark, sf01):
    stats = fj.query_stats(spark, sf01)
    splits = fj.query_split_assignment(spark, sf01)
    joined = stats.join(splits.withColumnRenamed("split", "s2"), "qid")
    assert joined.filter(F.col("split") != F.col("s2")).count() == 0
    assert splits.count() == stats.count()
    counts = {r.split: r.n_rows for r in fj.split_counts(spark, sf01).collect()}
    assert sum(counts.values()) == fj.feedback_judgments(spark, sf01).count()


def test_split_shares(spark):
    from rankfold.operators.splits import split_column
    keys = spark.range(20000).select(F.lit("r").alias("rater"), F.col("id").cast("string").alias("query_text"))
    shares = {r.s: r.c / 20000 for r in keys.select(split_column(["rater", "query_text"]).alias("s"))
              .groupBy("s").agg(F.count("*").alias("c")).collect()}
    assert shares["train"] == pytest.approx(0.64, abs=0.03)
    assert shares["valid"] == pytest.approx(0.16, abs=0.03)
    assert shares["test"] == pytest.approx(0.20, abs=0.03)


def test_mean_ndcg_by_split(spark, sf001):
    out = fj.mean_ndcg_by_split(spark, sf001).collect()
    report = fj.baseline_ndcg_report(spark, sf001)
    assert sum(r.n_queries for r in out) == report.count()
    assert all(0 <= r.mean_ndcg <= 100 for r in out)


def test_exclude_queries(spark, sf001):
    j = fj.feedback_judgments(spark, sf001)
    drop = spark.createDataFrame([(7,), (14,), (None,), (10 ** 9,)], "qid long")
    kept = fj.exclude_queries(j, drop)
    assert kept.filter(F.col("qid").isin(7, 14)).count() == 0
    assert kept.count() == j.filter(~F.col("qid").isin(7, 14)).count()
