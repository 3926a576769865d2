"""The listwise ranker trained on votes."""

import numpy as np
from pyspark.sql import functions as F
from rankfold.models.feedback_lists import training_lists


def test_long_queries_give_several_lists(spark):
    rows = spark.range(130).select((F.col("id") % 2 * F.col("id") % 3).alias("qid"), F.col("id").alias("pair_id"), F.lit("train").alias("split"),
                                   F.col("id").alias("relevance"), F.array(F.lit(1.0)).alias("features"))
    lists = [row.labels for row in training_lists(rows, 20).collect()]
    assert max(map(len, lists)) <= 20 and sorted(label for own in lists for label in own) == list(range(130))
