"""Rater agreement against a plain comparison of all raters and documents."""

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from rankfold.operators.agreement import compare_documents, compare_raters, rater_agreement, shared_judgments


def plain_agreement(rows):
    """Agreements and disagreements of each rater, from every two raters and every two documents of a search."""
    totals = {(rater, search, doc): votes for rater, search, doc, votes in rows}
    raters, searches = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    agree, disagree = Counter(), Counter()
    for search, (a, b) in itertools.product(searches, itertools.combinations(raters, 2)):
        shared = sorted(d for r, s, d in totals if (r, s) == (a, search) and (b, search, d) in totals)
        for x, y in itertools.combinations(shared, 2):
            signs = [totals[r, search, x] - totals[r, search, y] for r in (a, b)]
            if all(signs):
                (agree if signs[0] * signs[1] > 0 else disagree).update((a, b))
    return {r: (agree[r], disagree[r]) for r in raters}


def made_up_judgments():
    """One search with many raters of few documents, one with few raters of many, and a document of one rater only."""
    draw = random.Random(5)
    rows = [(f"r{r}", 1, d, draw.randint(-2, 3)) for r in range(30) for d in draw.sample(range(6), 3)]
    rows += [(f"r{r}", 2, d, draw.randint(-2, 3)) for r in range(3) for d in range(25)]
    return rows + [("alone", 3, 1, 2), ("alone", 3, 2, 1)]


def test_agreement_equals_plain_comparison(spark):
    rows = made_up_judgments()
    judgments = spark.createDataFrame(rows, "rater string, query_key long, doc_key long, vote_sum long")
    ways = {r.query_key: r.by_documents for r in shared_judgments(judgments).select("query_key", "by_documents").distinct().collect()}
    assert ways == {1: True, 2: False}
    found = {r.rater: (r.n_agree, r.n_disagree) for r in rater_agreement(judgments).collect()}
    assert found == plain_agreement(rows)


def test_both_ways_give_the_same_counts(spark):
    judgments = spark.createDataFrame(made_up_judgments(), "rater string, query_key long, doc_key long, vote_sum long")
    by_raters, by_documents = (
        {tuple(r) for r in way(judgments).groupBy("rater").agg(F.sum("agree").alias("agree"), F.sum("disagree").alias("disagree"))
         .where("agree + disagree > 0").collect()} for way in (compare_raters, compare_documents))
    assert by_raters == by_documents


def test_no_judgments(spark):
    assert rater_agreement(spark.createDataFrame([], "rater string, query_key long, doc_key long, vote_sum long")).isEmpty()
