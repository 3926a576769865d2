import pytest
from pyspark.sql import functions as F

from rankfold.operators.judgments import build_judgments, collapse_votes
from rankfold.operators.text_vectors import keyed
from rankfold.sources.tables import FEEDBACK_SCHEMA, read_table


@pytest.fixture(scope="module", params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ids_are_dense_and_ranks_complete(spark, folder):
    j = build_judgments(read_table(spark, folder, "search_feedback"), size_name="n")
    pairs = sorted(r.pair_id for r in j.select("pair_id").distinct().collect())
    qids = sorted(r.qid for r in j.select("qid").distinct().collect())
    assert pairs == list(range(len(pairs)))
    assert qids == list(range(1, len(qids) + 1))
    per_query = j.groupBy("qid").agg(F.count(F.lit(1)).alias("c"), F.min("true_rank").alias("lo"),
                                     F.max("true_rank").alias("hi"), F.countDistinct("true_rank").alias("d"),
                                     F.max("n").alias("n"))
    assert per_query.filter("lo <> 1 OR hi <> c OR d <> c OR n <> c").count() == 0
    assert j.select("qid", "pair_id").distinct().count() == j.count()


def test_same_result_under_any_partitioning(spark, folder):
    log = read_table(spark, folder, "search_feedback")
    one = build_judgments(log.coalesce(1))
    many = build_judgments(log.repartition(13, "doc_text"))
    assert _rows(one) == _rows(many)


def test_long_texts_are_not_shuffled_with_every_judgment(spark):
    log = spark.createDataFrame([(n, f"R{n % 7}", "search", n % 3, "long text " * 50 + str(n % 3), 0.5, 1, None) for n in range(60)],
                                FEEDBACK_SCHEMA)
    assert "doc_text" not in collapse_votes(log).columns
    plan = build_judgments(log)._jdf.queryExecution().optimizedPlan().toString()
    texts = plan[plan.rindex("Join"):]
    assert "Aggregate [doc_text" in texts  # joined from a table of the different texts
    found = build_judgments(log).collect()
    assert len(found) == 21 and {row.doc_text[-1] for row in found if row.doc_id == 2} == {"2"}


def test_keys_stand_for_the_texts_of_judgments(spark, odd):
    log = read_table(spark, odd, "search_feedback")
    want = keyed(build_judgments(log)).select("qid", "pair_id", "true_rank", "query_key", "doc_key")
    found = build_judgments(log, texts=False, keys=True)
    assert "text" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(found.select(*want.columns).collect()) == sorted(want.collect())


def test_judgments_of_some_queries_equal_those_of_a_full_build(spark, odd):
    log = read_table(spark, odd, "search_feedback")
    some = F.col("qid").isin(1, 7, 20)
    found = build_judgments(log, only=some)
    assert found.count() > 3 and sorted(found.collect()) == sorted(build_judgments(log).filter(some).collect())
