"""Jobs over the search-feedback log: validation, judgments, reports, pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rankfold.operators import agreement, related_searches as related
from rankfold.operators.ids import dense_index, materialize
from rankfold.operators.judgments import (JUDGMENT_COLUMNS, build_judgments, collapse_votes,
                                          has_judgment_keys, judged_rows, rank_by_similarity)
from rankfold.operators.rank_metrics import rank_ndcg
from rankfold.operators.splits import search_key, search_splits, split_column
from rankfold.operators.substring_index import build_index, find_rows
from rankfold.operators.text_vectors import text_key
from rankfold.session import scratch_path
from rankfold.sources.csv_files import read_judgments_csv, write_judgments_csv
from rankfold.sources.tables import FEEDBACK_SCHEMA, read_table, table_path


def load_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_feedback")


def validate_feedback(spark: SparkSession, log_path: str, valid_path: str,
                      quarantine_path: str) -> DataFrame:
    """Split a raw feedback log into valid rows and a quarantine table.

    A row is invalid when rater, query text or document text is missing; every
    other row (null or zero votes, missing times, late or re-delivered rows)
    is valid and kept unchanged.  Both tables are new folders (an existing
    folder is an error, never replaced).  Returns the valid table.
    """
    log = spark.read.schema(FEEDBACK_SCHEMA).parquet(log_path)
    ok = has_judgment_keys(log)
    log.filter(ok).write.parquet(valid_path)
    log.filter(~ok).write.parquet(quarantine_path)
    return spark.read.schema(FEEDBACK_SCHEMA).parquet(valid_path)


def feedback_ingest_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid rows of the feedback log; quarantine the rest."""
    base = scratch_path(spark, "feedback-ingest")
    return validate_feedback(spark, table_path(data_dir, "search_feedback"),
                             f"{base}/valid", f"{base}/quarantine")


def write_judgments(spark: SparkSession, data_dir: str, out_path: str | None = None,
                    size_name: str | None = None) -> DataFrame:
    """Build the judgments table, write it as Parquet and return it read back."""
    out_path = out_path or scratch_path(spark, "judgments")
    build_judgments(load_feedback(spark, data_dir), size_name=size_name) \
        .write.parquet(out_path)
    return spark.read.parquet(out_path)


def feedback_judgments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ranked relevance judgment per rater, query text and document text."""
    return write_judgments(spark, data_dir).select(*JUDGMENT_COLUMNS)


def baseline_ndcg_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query: how well the stored similarity ranking agrees with the votes.

    Judgments are ranked by vote (``true_rank``) and by similarity
    (``baseline_rank``, highest first, missing last, ties by ``pair_id``); the
    project's NDCG then scores the baseline.  Columns: qid, n_docs,
    ndcg_baseline.
    """
    judgments = build_judgments(load_feedback(spark, data_dir), size_name="n_docs", texts=False)
    ranked = rank_by_similarity(judgments)
    return rank_ndcg(ranked, "baseline_rank", "ndcg_baseline")


def query_judgments(spark: SparkSession, data_dir: str, qid: int = 1) -> DataFrame:
    """The ranked judgments of one query id (none for an unknown id)."""
    return build_judgments(load_feedback(spark, data_dir), only=F.col("qid") == F.lit(qid))


def exclude_queries(judgments: DataFrame, qids: DataFrame) -> DataFrame:
    """Judgments whose qid is not in ``qids`` (one column ``qid``).

    An anti join: null or unknown ids in the list remove nothing, and nothing
    is renumbered.
    """
    return judgments.join(qids.select("qid").filter(F.col("qid").isNotNull()).distinct(),
                          "qid", "left_anti")


def query_vote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total vote per qid, numbered by total ascending, then qid (bar chart data)."""
    totals = (build_judgments(load_feedback(spark, data_dir), texts=False)
              .groupBy("qid").agg(F.sum("vote_sum").cast("bigint").alias("vote_total")))
    return dense_index(totals, ["vote_total", "qid"], "order_no", start=1) \
        .select("qid", "vote_total", "order_no")


def with_split(judgments: DataFrame) -> DataFrame:
    """Attach each judgment's query split (train, valid or test)."""
    return judgments.withColumn("split", split_column(["rater", "query_text"]))


def query_split_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per qid with the query's split, stable as the log grows."""
    judgments = build_judgments(load_feedback(spark, data_dir), texts=False, with_split=True)
    return judgments.select("qid", "split").dropDuplicates(["qid"])


def leak_free_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per qid with its split, the same for all raters who made the same search.

    Letter case, word order and white space don't make another search.
    """
    judgments = build_judgments(load_feedback(spark, data_dir), texts=False,
                                query_columns={"search": search_key(F.col("query_text"))})
    queries = materialize(judgments.select("qid", "search").dropDuplicates(["qid"]), "query-searches")
    return queries.join(search_splits(queries), "search").select("qid", "split")


def query_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per qid: judged documents, their total vote and the query's split."""
    judgments = build_judgments(load_feedback(spark, data_dir), texts=False, with_split=True)
    return (judgments.groupBy("qid")
            .agg(F.count(F.lit(1)).alias("n_docs"),
                 F.sum("vote_sum").cast("bigint").alias("vote_total"),
                 F.first("split").alias("split")))


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judgments per split, largest first."""
    rows = judged_rows(load_feedback(spark, data_dir))
    judgments = rows.select(split_column(["rater", "query_text"]).alias("split"), text_key(F.col("doc_text")).alias("doc"),
                            "rater", text_key(F.col("query_text")).alias("query")).distinct()
    return (judgments.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
            .orderBy(F.col("n_rows").desc(), "split"))


def mean_ndcg_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean baseline NDCG per split, as a percentage rounded half-even to 0.1."""
    judgments = build_judgments(load_feedback(spark, data_dir), size_name="n_docs", texts=False, with_split=True)
    per_query = rank_ndcg(rank_by_similarity(judgments), "baseline_rank", "ndcg_baseline", carried=("split",))
    return (per_query.groupBy("split")
            .agg(F.count(F.lit(1)).alias("n_queries"),
                 F.bround(F.avg("ndcg_baseline") * 100, 1).alias("mean_ndcg")))


def feedback_rows_page(spark: SparkSession, data_dir: str, offset: int = 1000,
                       n: int = 100) -> DataFrame:
    """Rows offset+1 .. offset+n of the log in time order (missing times last).

    Planned as a bounded top-k (each task keeps offset+n rows), not a full sort.
    """
    log = load_feedback(spark, data_dir)
    order = [F.col("created_at").asc_nulls_last(), F.col("row_id").asc()]
    page = log.orderBy(*order).limit(offset + n).offset(offset)
    # The page holds at most n rows, so numbering it in one task is bounded.
    w = Window.orderBy(*order)
    return page.select((F.row_number().over(w) + F.lit(offset)).cast("bigint").alias("position"),
                       *log.columns)


def text_contains_filter(spark: SparkSession, data_dir: str, needle: str = "aceite") -> DataFrame:
    """Feedback rows whose document text contains ``needle`` (case-sensitive)."""
    log = load_feedback(spark, data_dir)
    return log.filter(F.col("doc_text").contains(needle)).select("row_id", "doc_id")


def indexed_text_search(spark: SparkSession, data_dir: str, needle: str = "aceite", folder: str | None = None) -> DataFrame:
    """The same rows as ``text_contains_filter``, through an index that further searches of the log can use."""
    folder = folder or scratch_path(spark, "text-index")
    build_index(load_feedback(spark, data_dir).select("row_id", "doc_id", "doc_text"), "doc_text", folder)
    return find_rows(spark, folder, needle).select("row_id", "doc_id")


def judgments_csv_handoff(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write judgments as the header CSV the export job reads, and read it back typed."""
    folder = folder or scratch_path(spark, "judgments-csv")
    judgments = build_judgments(load_feedback(spark, data_dir))
    handoff = judgments.select(F.col("qid").alias("QID"),
                               F.col("query_text").alias("TEXTO_COMPARACION"),
                               F.col("doc_text").alias("D_EVENTO"),
                               F.col("true_rank").cast("double").alias("RANK"))
    write_judgments_csv(handoff, folder)
    return read_judgments_csv(spark, folder)


def rater_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each rater orders two documents of a search as other raters do."""
    votes = collapse_votes(judged_rows(load_feedback(spark, data_dir)))
    return agreement.rater_agreement(materialize(votes.select("rater", "query_key", "doc_key", "vote_sum"), "rater-votes"))


def related_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every search, five others whose users found the same documents useful."""
    return related.related_searches(judged_rows(load_feedback(spark, data_dir)))
