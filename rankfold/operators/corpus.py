"""Corpus operators: tokens per file, vocabularies, stop words, sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfold.functions import text as tx
from rankfold.operators.ids import dense_index, materialize

BROADCAST_ROWS = 1_000_000  # largest side of short rows (tokens, ids) broadcast after a row count


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` has at most ``max_rows`` rows.

    Meant for sides of short rows (a token and an id or two); wider rows
    need a bound on their values instead.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def clean_text(files: DataFrame) -> DataFrame:
    """(path, text) with one leading byte-order mark removed from each text."""
    return files.select("path", tx.strip_bom("text").alias("text"))


def token_rows(files: DataFrame, pattern: str = tx.WORD_TOKEN_PATTERN) -> DataFrame:
    """One row per token occurrence: path, token_no (0-based in the file), token."""
    return (clean_text(files)
            .select("path", F.posexplode(tx.regex_tokens(F.col("text"), pattern)).alias("token_no", "token"))
            .select("path", F.col("token_no").cast("bigint").alias("token_no"), "token"))


def distinct_token_count(files: DataFrame) -> DataFrame:
    """One row: all token occurrences and the number of distinct (case-sensitive) tokens."""
    tokens = token_rows(files)
    return tokens.agg(F.count(F.lit(1)).alias("n_tokens"),
                      F.count_distinct("token").alias("n_distinct"))


def token_counts(files: DataFrame) -> DataFrame:
    """Lower-cased token -> occurrences over the corpus (combined per task first)."""
    return (token_rows(files).select(F.lower("token").alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("count")))


def build_vocab(files: DataFrame, min_count: int = 5) -> DataFrame:
    """Vocabulary (token, id, count): tokens seen at least ``min_count`` times,
    numbered 0.. by count descending, then token in code-point order."""
    counts = token_counts(files).filter(F.col("count") >= min_count)
    return dense_index(counts, [F.col("count").desc(), F.col("token").asc()], "id") \
        .select("token", "id", F.col("count").cast("bigint").alias("count"))


def stopword_list(lines: DataFrame) -> DataFrame:
    """Words of a stop-word file held as (line_no, text) lines.

    Line 0 is a header and is skipped.  A leading byte-order mark is removed,
    the word is the text before the first tab, and blank lines are dropped.
    Nothing else is trimmed; case and repeats are kept.
    """
    body = lines.filter(F.col("line_no") > 0).select("line_no", tx.strip_bom("text").alias("text"))
    return (body.filter(~tx.is_blank(F.col("text")))
            .select("line_no", F.substring_index("text", "\t", 1).alias("word")))


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Drop tokens whose lower-case form equals a lower-cased, trimmed stop word.

    The stop-word side is broadcast only after its size is checked, so the
    token side is never shuffled on the (heavily skewed) token value.
    """
    words = (stopwords.select(F.lower(tx.trim_space(F.col("word"))).alias("_rf_stop"))
             .distinct())
    keyed = tokens.withColumn("_rf_stop", F.lower("token"))
    return keyed.join(broadcast_if_small(words), "_rf_stop", "left_anti").drop("_rf_stop")


def sentence_rows(files: DataFrame) -> DataFrame:
    """One row per sentence: path, sentence_no (0-based), sentence."""
    return (clean_text(files)
            .select("path", F.posexplode(tx.sentences(F.col("text"))).alias("sentence_no", "sentence"))
            .select("path", F.col("sentence_no").cast("bigint").alias("sentence_no"), "sentence"))


#: A word for abbreviations: letters, perhaps with single periods between them.
LETTERS = r"\p{L}+(?:\.\p{L}+)*"


def abbreviations(files: DataFrame, least: int = 5, certain: int = 20, share: float = 0.9, evidence: float = 10.8) -> DataFrame:
    """(word, n, n_period, evidence): lower-cased words that a single period belongs to, learned from ``files``.

    A word that occurs ``certain`` times and always has a single period right after it is an abbreviation.  One that
    occurs less than ``least`` times, or has the period in less than ``share`` of its places, is none.  Between these, a
    likelihood-ratio test decides: the period must follow the word far more often than it follows words in general.  The
    default for ``evidence`` is exceeded by chance once in a thousand words.
    """
    places = clean_text(files).select(F.explode(tx.regex_tokens(F.col("text"), rf"{LETTERS}(?:\.(?![.!?]))?")).alias("place"))
    words = places.select(F.lower(F.regexp_replace("place", r"\.$", "")).alias("word"), F.col("place").endswith(".").cast("int").alias("period"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("period").alias("n_period"))
    counts = materialize(counts, "period-counts")
    total = counts.agg(F.sum("n_period") / F.sum("n")).first()[0] or 0.0
    usual = min(max(total, 1e-12), 1 - 1e-12)

    def likelihood(chance):
        without = F.col("n") - F.col("n_period")
        return F.col("n_period") * F.log(chance) + F.when(without > 0, without * F.log(1 - chance)).otherwise(0.0)

    own = F.col("n_period") / F.col("n")
    candidates = counts.filter((F.col("n") >= least) & (own >= share)).withColumn(
        "evidence", F.when(own > usual, 2 * (likelihood(own) - likelihood(F.lit(usual)))).otherwise(0.0))
    return candidates.filter(((F.col("n") >= certain) & (own == 1)) | (F.col("evidence") > evidence))


def whole_sentences(files: DataFrame, known: DataFrame) -> DataFrame:
    """One row per sentence as ``sentence_rows`` gives them, but a single period after a ``word`` of ``known`` ends none."""
    lines = clean_text(files).select("path", F.posexplode(F.split("text", "\n", -1)).alias("line", "text"))
    pieces = lines.select("path", "line", F.posexplode(F.split("text", tx.SENTENCE_BREAK, -1)).alias("piece_no", "piece")).withColumn(
        "word", F.lower(F.regexp_extract("piece", rf"({LETTERS})\.$", 1)))
    words = broadcast_if_small(known.select("word", F.lit(True).alias("goes_on")))
    in_order = Window.partitionBy("path").orderBy("line", "piece_no")  # one file, which is one value of ``text``
    begins = (F.col("piece_no") == 0) | F.lag("goes_on").over(in_order).isNull()
    numbered = pieces.join(words, "word", "left").withColumn("begins", begins.cast("int")).withColumn(
        "sentence_no", F.sum("begins").over(in_order))
    joined = numbered.groupBy("path", "sentence_no").agg(F.array_sort(F.collect_list(F.struct("piece_no", "piece"))).alias("pieces"))
    texts = joined.select("path", "sentence_no", tx.trim_space(F.array_join("pieces.piece", "")).alias("sentence")).filter("sentence <> ''")
    place = F.row_number().over(Window.partitionBy("path").orderBy("sentence_no")) - 1
    return texts.select("path", place.cast("bigint").alias("sentence_no"), "sentence")


def regex_match_filter(files: DataFrame, patterns: tuple[str, ...] = (".*ing", "^a")) -> DataFrame:
    """For each pattern, the distinct tokens it matches from their first character."""
    distinct = token_rows(files).select("token").distinct()
    hits = [distinct.filter(tx.matches_at_start(F.col("token"), p)).select(F.lit(p).alias("pattern"), "token")
            for p in patterns]
    out = hits[0]
    for h in hits[1:]:
        out = out.unionByName(h)
    return out


def heavy_hitters(tokens: DataFrame, top: int = 100, tracked: int = 10_000) -> DataFrame:
    """(freq_rank, token, est_count): the ``top`` most frequent tokens in one pass, with approximate counts.

    Every task keeps a sketch of at most ``tracked`` tokens, whatever it reads.  An estimate is off by less than
    ``4 / tracked`` of all occurrences.
    """
    sketch = tokens.agg(F.expr(f"approx_top_k(token, {top}, {tracked})").alias("found"))
    ranked = F.array_sort(F.transform("found", lambda x: F.struct((-x["count"]).alias("below"), x["item"].alias("token"))))
    return sketch.select(F.posexplode(ranked).alias("place", "x")).select(
        (F.col("place") + 1).cast("int").alias("freq_rank"), "x.token", (-F.col("x.below")).cast("bigint").alias("est_count"))
