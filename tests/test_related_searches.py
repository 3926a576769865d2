"""Related searches against a plain comparison of all searches."""

import random
from collections import defaultdict
from rankfold.plans import feedback_jobs
from rankfold.plans.feedback_sql import RELATED_SEARCHES_SQL
from tests.oracle import assert_same_rows

VOTES = "query_text string, doc_text string, vote int"


def plain_related(rows, n=5):
    votes = defaultdict(int)
    for query, doc, vote in rows:
        votes[" ".join(query.lower().split()), doc] += vote or 0
    useful = defaultdict(set)
    for (search, doc), total in votes.items():
        if total > 0:
            useful[search].add(doc)
    found = set()
    for search, docs in useful.items():
        others = sorted((-len(docs & more) / len(docs | more), other, len(docs & more))
                        for other, more in useful.items() if other != search and docs & more)
        found |= {(search, rank, other, shared, -overlap) for rank, (overlap, other, shared) in enumerate(others[:n], 1)}
    return found


def test_against_reference_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_same_rows(feedback_jobs.related_searches(spark, folder), folder, RELATED_SEARCHES_SQL)
