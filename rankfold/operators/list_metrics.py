"""Ranking metrics over answer lists: NDCG@k, smooth NDCG loss, ROC AUC.

All list metrics use the first ``list_size`` examples of a list, leave out
examples without a relevance label, use gain ``2^label - 1`` and discount
``1 / log2(position + 1)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rankfold.operators.answer_lists import scored_examples, with_models
from rankfold.operators.ids import running_total


def gain(label: Column) -> Column:
    return F.pow(F.lit(2.0), label.cast("double")) - 1.0


def discount(position: Column) -> Column:
    return 1.0 / F.log2(position.cast("double") + 1.0)


def _list_model_universe(lists: DataFrame, scores: DataFrame) -> DataFrame:
    return with_models(lists.select("list_id"), scores)


def ndcg_at_k(lists: DataFrame, scores: DataFrame, ks: Sequence[int] = (1, 3, 5, 10),
              list_size: int = 50) -> DataFrame:
    """Graded NDCG@k per list, model and k.

    Examples are ordered by score descending, unscored last, ties by
    position; the ideal order sorts by label.  NDCG is 0 when IDCG@k is 0,
    including lists with no labeled example.
    """
    rows = (scored_examples(lists, scores)
            .filter((F.col("example_no") < list_size) & F.col("relevance").isNotNull()))
    by_list = Window.partitionBy("list_id", "model")
    rows = (rows.withColumn("_rf_p", F.row_number().over(
                by_list.orderBy(F.col("score").desc_nulls_last(), F.col("example_no").asc())))
            .withColumn("_rf_q", F.row_number().over(
                by_list.orderBy(F.col("relevance").desc(), F.col("example_no").asc()))))
    g = gain(F.col("relevance"))
    aggs = []
    for k in ks:
        aggs.append(F.sum(F.when(F.col("_rf_p") <= k, g * discount(F.col("_rf_p"))).otherwise(0.0)).alias(f"dcg{k}"))
        aggs.append(F.sum(F.when(F.col("_rf_q") <= k, g * discount(F.col("_rf_q"))).otherwise(0.0)).alias(f"idcg{k}"))
    per_list = rows.groupBy("list_id", "model").agg(*aggs)
    full = _list_model_universe(lists, scores).join(per_list, ["list_id", "model"], "left")
    entries = [F.struct(F.lit(k).cast("int").alias("k"),
                        F.when(F.coalesce(F.col(f"idcg{k}"), F.lit(0.0)) > 0,
                               F.col(f"dcg{k}") / F.col(f"idcg{k}")).otherwise(0.0).alias("ndcg"))
               for k in ks]
    return (full.select("list_id", "model", F.explode(F.array(*entries)).alias("e"))
            .select("list_id", "model", "e.k", "e.ndcg"))


def approx_ndcg_loss(lists: DataFrame, scores: DataFrame, temperature: float = 0.1,
                     list_size: int = 50) -> DataFrame:
    """Smooth NDCG loss per list and model (the listwise training objective).

    Kept examples are the first ``list_size`` with a label and a score.  The
    smooth position of example i is 1 + sum over other kept j of
    sigmoid((s_j - s_i) / T); the loss is minus the DCG at smooth positions
    over the ideal DCG, and 0 when nothing is kept or IDCG is 0.  Quadratic in
    the kept count, which the list size caps.
    """
    kept = (scored_examples(lists, scores)
            .filter((F.col("example_no") < list_size) & F.col("relevance").isNotNull()
                    & F.col("score").isNotNull()))
    per_list = kept.groupBy("list_id", "model").agg(
        F.collect_list(F.struct(F.col("score").alias("s"),
                                F.col("relevance").cast("double").alias("l"))).alias("items"))
    t = float(temperature)

    def smooth_position(i):
        # sigmoid(0) = 0.5 is the term of i itself, removed to sum over j != i only.
        total = F.aggregate("items", F.lit(0.0),
                            lambda acc, x: acc + 1.0 / (1.0 + F.exp(-(x["s"] - i["s"]) / t)))
        return 1.0 + total - 0.5

    dcg = F.aggregate(F.transform("items", lambda i: gain(i["l"]) / F.log2(1.0 + smooth_position(i))),
                      F.lit(0.0), lambda a, b: a + b)
    ideal = F.array_sort(F.transform("items", lambda i: -i["l"]))
    idcg = F.aggregate(F.transform(ideal, lambda v, p: gain(-v) / F.log2(p.cast("double") + 2.0)),
                       F.lit(0.0), lambda a, b: a + b)
    losses = per_list.select("list_id", "model", dcg.alias("dcg"), idcg.alias("idcg"))
    full = _list_model_universe(lists, scores).join(losses, ["list_id", "model"], "left")
    return full.select("list_id", "model",
                       F.when(F.coalesce(F.col("idcg"), F.lit(0.0)) > 0, -F.col("dcg") / F.col("idcg"))
                       .otherwise(0.0).alias("loss"))


def masked_auc(lists: DataFrame, scores: DataFrame) -> DataFrame:
    """ROC AUC per model over every labeled, scored example (relevance > 0 positive).

    Ties count one half.  Examples are first counted per (model, score);
    a distributed prefix sum over the score order then gives, for each score,
    the negatives below it, so no model's examples meet in one task.
    A model without any such example has a null AUC and zero counts.
    """
    rows = (scored_examples(lists, scores, every_model=False)
            .filter(F.col("relevance").isNotNull() & F.col("score").isNotNull()
                    & (F.col("relevance") >= 0)))
    counts = rows.groupBy("model", "score").agg(
        F.sum(F.when(F.col("relevance") > 0, 1).otherwise(0)).cast("double").alias("n_pos"),
        F.sum(F.when(F.col("relevance") == 0, 1).otherwise(0)).cast("double").alias("n_neg"))
    cum = running_total(counts, ["model", "score"], ["n_neg"])
    agg = cum.groupBy("model").agg(
        F.sum(F.col("n_pos") * F.col("before_n_neg")).alias("s1"),
        F.sum(F.col("n_pos") * F.col("n_neg")).alias("s2"),
        F.sum("n_pos").alias("p"), F.sum("n_neg").alias("n"),
        F.min("before_n_neg").alias("start"))
    auc = (F.col("s1") - F.col("start") * F.col("p") + 0.5 * F.col("s2")) / (F.col("p") * F.col("n"))
    models = scores.select("model").filter(F.col("model").isNotNull()).distinct()
    return models.join(agg, "model", "left").select(
        "model", F.when((F.col("p") > 0) & (F.col("n") > 0), auc).alias("auc"),
        F.coalesce("p", F.lit(0)).cast("bigint").alias("n_pos"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_neg"))


def ranker_comparison(lists: DataFrame, scores: DataFrame, old: str = "lin-2022.11",
                      new: str = "dnn-2023.01", k: int = 10) -> DataFrame:
    """Per list: NDCG@k of an older and a newer ranker, the gain, size and label total."""
    ndcg = ndcg_at_k(lists, scores, ks=(k,))
    pivot = ndcg.groupBy("list_id").agg(
        F.max(F.when(F.col("model") == old, F.col("ndcg"))).alias("ndcg_old"),
        F.max(F.when(F.col("model") == new, F.col("ndcg"))).alias("ndcg_new"))
    sizes = lists.select(
        "list_id",
        F.size("examples").cast("bigint").alias("n_examples"),
        F.aggregate("examples", F.lit(0).cast("bigint"),
                    lambda acc, e: acc + F.coalesce(e["relevance"], F.lit(0).cast("bigint"))).alias("label_total"))
    return (sizes.join(pivot, "list_id", "left")
            .select("list_id", "ndcg_old", "ndcg_new",
                    (F.col("ndcg_new") - F.col("ndcg_old")).alias("delta"),
                    "n_examples", "label_total"))
