"""Jobs over the text corpus, stop-word files, vocabularies and judgment texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.functions import text as tx
from rankfold.operators import corpus as co
from rankfold.operators.subwords import learn_subwords
from rankfold.operators.vocabulary_sizes import add_summaries, folder_sizes
from rankfold.session import scratch_path
from rankfold.sources.tables import read_table
from rankfold.sources.text_files import read_lines, scan_corpus, write_lines


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_files")


def corpus_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``: relative path, text without byte-order mark, n_chars."""
    return scan_corpus(spark, root)


def corpus_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus file split into word tokens (punctuation and clitics apart)."""
    return co.token_rows(_corpus(spark, data_dir))


def distinct_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus size in tokens and the size of its case-sensitive token set."""
    return co.distinct_token_count(_corpus(spark, data_dir))


def corpus_vocab_export(spark: SparkSession, data_dir: str, path: str | None = None,
                        min_count: int = 5) -> DataFrame:
    """Frequency-ordered vocabulary of the corpus, also written one token per line."""
    path = path or scratch_path(spark, "corpus-vocab")
    vocab = co.build_vocab(_corpus(spark, data_dir), min_count=min_count)
    write_lines(vocab, "token", "id", path)
    return vocab


def word_vector_vocab_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The word-vector vocabulary written as a text file in index order, read back."""
    path = path or scratch_path(spark, "w2v-vocab")
    vectors = read_table(spark, data_dir, "word_vectors")
    write_lines(vectors, "token", "word_index", path)
    return read_lines(spark, path).select("line_no", F.col("text").alias("token"))


def stopword_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop words: first tab field of each non-blank line after the header."""
    return co.stopword_list(read_table(spark, data_dir, "stopword_lines"))


def stopword_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus tokens without stop words (compared case-insensitively)."""
    stop = co.stopword_list(read_table(spark, data_dir, "stopword_lines"))
    return co.remove_stopwords(co.token_rows(_corpus(spark, data_dir)), stop)


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct judgment texts lower-cased and split on ASCII white space."""
    j = read_table(spark, data_dir, "ranked_judgments")
    texts = (j.select(F.col("TEXTO_COMPARACION").alias("text"))
             .unionByName(j.select(F.col("D_EVENTO").alias("text")))
             .filter(F.col("text").isNotNull()).distinct())
    return texts.select("text", tx.whitespace_tokens(F.col("text")).alias("tokens"))


def sentence_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corpus file split into trimmed sentences."""
    return co.sentence_rows(_corpus(spark, data_dir))


def abbreviation_sentences(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every corpus file split into sentences that don't break after abbreviations.

    Abbreviations are learned from the corpus, in whatever language it is, and written to ``path``.
    """
    path = path or scratch_path(spark, "abbreviations")
    files = _corpus(spark, data_dir)
    co.abbreviations(files).write.parquet(path)
    return co.whole_sentences(files, spark.read.parquet(path))


def subword_vocab_fit(spark: SparkSession, data_dir: str, path: str | None = None, size: int = 2_000) -> DataFrame:
    """A subword vocabulary learned from the corpus, also written one token per line for the wordpiece jobs."""
    path = path or scratch_path(spark, "subword-vocab")
    tokens = learn_subwords(co.token_counts(_corpus(spark, data_dir)), size)
    vocab = spark.createDataFrame(list(enumerate(tokens)), "line_no bigint, token string")
    write_lines(vocab, "token", "line_no", path)
    return vocab


def folder_vocabulary(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Files, tokens and different tokens of every corpus folder; a later run with the same ``path`` reads only new files."""
    path = path or scratch_path(spark, "file-summaries")
    return folder_sizes(add_summaries(_corpus(spark, data_dir), path))


def regex_tokens(spark: SparkSession, data_dir: str,
                 pattern: str = tx.SOCIAL_TOKEN_PATTERN) -> DataFrame:
    """Hashtags, mentions and exclamation runs (or any user pattern) per file."""
    return co.token_rows(_corpus(spark, data_dir), pattern)


def regex_match_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct corpus tokens matched from their start by .*ing and by ^a."""
    return co.regex_match_filter(_corpus(spark, data_dir))


def approx_token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent lower-cased tokens, counted approximately in one pass."""
    tokens = co.token_rows(_corpus(spark, data_dir)).select(F.lower("token").alias("token"))
    return co.heavy_hitters(tokens)
