"""Answer lists: examples, their latest scores, padding and reordering.

A list is one ``qa_lists`` row: a question (``context``) and its candidate
answers (``examples``) in list order.  An example is addressed by
``(list_id, example_no)``, its 0-based position.  Scores come from
``answer_scores``; the score of an example under a model is the one with the
latest ``scored_at`` (equal times: the larger score), repeated rows count
once, and no row or a null score leaves the example unscored.

Per-list work stays inside one row or one small window: a list is a single
input row, so its size is bounded by what one row already holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def example_rows(lists: DataFrame) -> DataFrame:
    """One row per example: list_id, example_no (int) and the example fields."""
    return lists.select(
        "list_id", F.posexplode("examples").alias("example_no", "ex")
    ).select(
        "list_id",
        F.col("example_no").cast("int").alias("example_no"),
        F.col("ex.document_id").alias("document_id"),
        F.col("ex.document").alias("document"),
        F.col("ex.document_tokens").alias("document_tokens"),
        F.col("ex.relevance").alias("relevance"),
    )


def latest_scores(scores: DataFrame) -> DataFrame:
    """One row per (list_id, example_no, model) with its current score (may be null).

    ``max`` of (scored_at, score) picks the latest row, and among rows of the
    same time the larger score (null sorts lowest).  It is a plain aggregate,
    combined per task before the shuffle.
    """
    latest = F.max(F.struct(F.col("scored_at"), F.col("score")))
    return (scores.groupBy("list_id", "example_no", "model")
            .agg(latest.alias("s"))
            .select("list_id", "example_no", "model", F.col("s.score").alias("score")))


def with_models(df: DataFrame, scores: DataFrame) -> DataFrame:
    """Repeat every row once for each model in ``scores``; their names come from a scalar subquery, not a join."""
    return df.withColumn("model", F.explode(scores.agg(F.collect_set("model")).scalar()))


def scored_examples(lists: DataFrame, scores: DataFrame, every_model: bool = True) -> DataFrame:
    """Examples with their score under each model.

    ``every_model=True`` gives every example a row for every model in the
    score table (unscored where the model gave no score); otherwise only
    (example, model) pairs with a score row appear.
    """
    examples = example_rows(lists)
    current = latest_scores(scores)
    if every_model:
        return with_models(examples, scores).join(
            current, ["list_id", "example_no", "model"], "left")
    return examples.join(current, ["list_id", "example_no"], "inner")


def score_order(score: str = "score") -> list[Column]:
    """Best first: score descending, unscored last, ties by position."""
    return [F.col(score).desc_nulls_last(), F.col("example_no").asc()]


def pad_labels(examples_col: str = "examples", size: int = 50, pad_label: int = -1) -> dict[str, Column]:
    """Columns labels, mask and list_size for lists cut or padded to ``size``.

    Labels are the relevance of the first ``size`` examples (null becomes
    ``pad_label``), then ``pad_label`` up to ``size`` entries; the mask marks
    real examples; ``list_size`` is the length before truncation.
    """
    kept = F.slice(F.col(examples_col), 1, size)
    n_pad = F.greatest(F.lit(size) - F.size(kept), F.lit(0))
    labels = F.concat(
        F.transform(kept, lambda e: F.coalesce(e["relevance"], F.lit(pad_label).cast("bigint"))),
        F.array_repeat(F.lit(pad_label).cast("bigint"), n_pad))
    mask = F.concat(F.transform(kept, lambda e: F.lit(True)), F.array_repeat(F.lit(False), n_pad))
    return {"labels": labels, "mask": mask, "list_size": F.size(F.col(examples_col)).cast("int")}


def padded_lists(lists: DataFrame, size: int = 50, pad_label: int = -1) -> DataFrame:
    """One row per list: labels, mask and original size, cut or padded to ``size``."""
    cols = pad_labels(size=size, pad_label=pad_label)
    return lists.select("list_id", *[c.alias(n) for n, c in cols.items()])


def mask_padded_scores(lists: DataFrame, scores: DataFrame, size: int = 50,
                       eps: float = 1e-5) -> DataFrame:
    """Scores of padding and unlabeled slots pushed below every real score.

    Each list becomes ``size`` slots per model.  A slot's label is the
    relevance, or -1 for padding and null relevance; its score is the
    example's score (null if unscored or padding).  With ``m`` the smallest
    non-null score of the model over all examples, also those beyond ``size``, the masked score
    is the score where the label is >= 0 and the score is known, else
    ``m - eps``.
    """
    slots = with_models(lists.select("list_id"), scores).select(
        "list_id", "model", F.explode(F.sequence(F.lit(0), F.lit(size - 1))).alias("slot"))
    examples = example_rows(lists).filter(F.col("example_no") < size)
    current = latest_scores(scores)
    filled = (slots.join(examples, (slots.list_id == examples.list_id) & (slots.slot == examples.example_no), "left")
              .select(slots.list_id, slots.model, slots.slot, examples.relevance, examples.example_no)
              .join(current, ["list_id", "example_no", "model"], "left")
              .select("list_id", "model", F.col("slot").cast("int").alias("slot"),
                      F.coalesce(F.col("relevance"), F.lit(-1).cast("bigint")).alias("label"),
                      "score"))
    floor = current.groupBy("model").agg((F.min("score") - F.lit(eps)).alias("_rf_floor"))
    # One row per model: a small, known-size side.
    return (filled.join(F.broadcast(floor), "model")
            .withColumn("masked_score",
                        F.when((F.col("label") >= 0) & F.col("score").isNotNull(), F.col("score"))
                        .otherwise(F.col("_rf_floor")))
            .select("list_id", "model", "slot", "label", "score", "masked_score"))


def lists_sorted_by_score(lists: DataFrame, scores: DataFrame) -> DataFrame:
    """Per list and model with scores: all document ids, best score first.

    Unscored examples follow the scored ones; ties and unscored examples keep
    list order.  Null document ids stay in place as nulls.
    """
    rows = scored_examples(lists, scores, every_model=True)
    present = latest_scores(scores).select("list_id", "model").distinct()
    rows = rows.join(present, ["list_id", "model"], "left_semi")
    key = F.struct(
        F.col("score").isNull().alias("unscored"),
        (-F.col("score")).alias("neg_score"),
        F.col("example_no").alias("example_no"),
        F.col("document_id").alias("document_id"))
    return (rows.groupBy("list_id", "model")
            .agg(F.array_sort(F.collect_list(key)).alias("_rf_sorted"))
            .select("list_id", "model",
                    F.transform("_rf_sorted", lambda s: s["document_id"]).alias("document_ids")))


def top_answers(lists: DataFrame, scores: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best scored answers per list and model, with the question text."""
    from pyspark.sql.window import Window

    rows = scored_examples(lists, scores, every_model=False).filter(F.col("score").isNotNull())
    w = Window.partitionBy("list_id", "model").orderBy(*score_order())
    questions = lists.select("list_id", F.col("context.query").alias("query"))
    top = rows.withColumn("answer_rank", F.row_number().over(w)).filter(F.col("answer_rank") <= k)
    return (top.join(questions, "list_id")
            .select("list_id", "model", F.col("answer_rank").cast("int").alias("answer_rank"),
                    "query", "document_id",
                    F.coalesce(F.array_join("document_tokens", " "), F.lit("")).alias("answer"),
                    "score"))


def prediction_dense_rank(lists: DataFrame, scores: DataFrame) -> DataFrame:
    """Dense rank of each scored example's score within its list, ascending."""
    from pyspark.sql.window import Window

    rows = scored_examples(lists, scores, every_model=False).filter(F.col("score").isNotNull())
    w = Window.partitionBy("list_id", "model").orderBy(F.col("score").asc())
    return rows.select("list_id", "model", "example_no", "score",
                       F.dense_rank().over(w).cast("int").alias("model_rank"))
