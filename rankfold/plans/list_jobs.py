"""Jobs over answer lists and ranker scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankfold.operators import answer_lists as al
from rankfold.operators import list_metrics as lm
from rankfold.operators.judgment_lists import group_lists as nest_judgments
from rankfold.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "qa_lists"), read_table(spark, data_dir, "answer_scores")


def padded_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answer list cut or padded to 50 labels, with mask and original size."""
    return al.padded_lists(read_table(spark, data_dir, "qa_lists"))


def mask_padded_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot scores with padding and unlabeled answers pushed below every real score."""
    return al.mask_padded_scores(*_inputs(spark, data_dir))


def lists_sorted_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answer list reordered by each ranker's scores, best first."""
    return al.lists_sorted_by_score(*_inputs(spark, data_dir))


def top_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best answers of every question under each ranker."""
    return al.top_answers(*_inputs(spark, data_dir))


def prediction_dense_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense ascending ranks of each ranker's predictions within each list."""
    return al.prediction_dense_rank(*_inputs(spark, data_dir))


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded NDCG at 1, 3, 5 and 10 for each list and ranker."""
    return lm.ndcg_at_k(*_inputs(spark, data_dir))


def approx_ndcg_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth NDCG loss (temperature 0.1) for each list and ranker."""
    return lm.approx_ndcg_loss(*_inputs(spark, data_dir))


def masked_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of each ranker over all labeled answers."""
    return lm.masked_auc(*_inputs(spark, data_dir))


def ranker_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per list: NDCG@10 of the older and newer ranker and the newer one's gain."""
    return lm.ranker_comparison(*_inputs(spark, data_dir))


def group_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The judgments file nested into one rank-ordered list per query id."""
    return nest_judgments(read_table(spark, data_dir, "ranked_judgments"))
