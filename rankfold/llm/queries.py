"""The training-data operators applied to the ``documents`` and ``embeddings`` tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.llm.exact_duplicates import mark_duplicates
from rankfold.llm.frames import WORD_PATTERN, documents, small_side, written
from rankfold.llm.language_spans import fit_languages, language_column
from rankfold.llm.merkle_manifest import fold_proof, prove_rows, row_digest
from rankfold.llm.nearest_vectors import top_k_products
from rankfold.llm.ngram_scores import score_texts
from rankfold.llm.pseudonyms import pseudonymize
from rankfold.llm.repeated_passages import remove_repeats
from rankfold.llm.secret_tagger import LEAST, fit_secret_field, secret_spans
from rankfold.llm.simhash_duplicates import near_duplicate_components
from rankfold.llm.source_mixing import mix_sources
from rankfold.llm.token_counts import prefix_counts
from rankfold.llm.vector_codes import fit_codes
from rankfold.sources.tables import read_table


def remainder(divisor: int, id_column: str = "doc_id"):
    """The CRC-32 of the id's decimal digits modulo ``divisor``, which splits documents for training and testing."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % divisor


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash over three-word shingles, three differing bits at most."""
    found = near_duplicate_components(documents(spark, folder), shingle_words=3, max_bits=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens; ``base_sha256`` digests what the fixed patterns find."""
    docs = documents(spark, folder)
    found = docs.select("doc_id", secret_spans(fit_secret_field(docs), F.col("text")).alias("found"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")

    base = F.filter("found", lambda span: span.kind.isin(*LEAST))
    counts = [F.size(F.filter("found", is_kind)).cast("long").alias(f"n_{kind}") for kind, is_kind in (
        ("assign", lambda span: span.kind == "assign"), ("access", lambda span: span.kind == "access"),
        ("hex", lambda span: span.kind == "hex"))]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed("found").alias("spans"))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with pseudonyms for personal data; the key comes from the environment variable PSEUDONYM_KEY."""
    docs = documents(spark, folder).select("doc_id", "text")
    return pseudonymize(docs, os.environ.get("PSEUDONYM_KEY", ""))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has not seen a fifth of them."""
    docs = documents(spark, folder).select("doc_id", "text", "lang", (remainder(5) == 0).alias("held_out"))
    model = fit_languages(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language_column(model, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.share").alias("score"),
        "found.spans")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of 50 bytes or more that an earlier one already has."""
    return remove_repeats(documents(spark, folder).select("doc_id", "text")).select(
        "doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each distinct text: the newest, by its id."""
    return mark_duplicates(documents(spark, folder)).select("doc_id", "duplicate.*")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model that has not seen a seventh of them."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = remainder(7) == 2
    scored = score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *[c for c in scored.columns if c != "doc_id"])


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often a training mix takes each document so that sources meet their target shares."""
    docs = documents(spark, folder)
    mixed = mix_sources(docs.select("doc_id", "text", "source"), F.array("source"),
                        F.regexp_count("text", F.lit(WORD_PATTERN)))
    own = F.element_at("mix.memberships", 1)
    return mixed.select("doc_id", "mix.size", own.source_size.alias("source_size"), own.target.alias("target"),
                        (F.col("mix.copies") * F.col("mix.size")).alias("taken"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding among all others, by integer inner product."""
    return top_k_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as eight four-bit codes, how far they are off, and the sum of that over embeddings with its label."""
    rows = read_table(spark, folder, "embeddings")
    codes = fit_codes(rows)
    coded = written(rows.select("vec_id", "label", codes.encode(F.col("embedding")).alias("found")).where("found is not null").select(
        "vec_id", "label", F.array_join(F.transform("found.entries", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
        .alias("code"), "found.error"), "vector-codes")
    labels = written(coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(small_side(labels), F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codes.digest()).alias("codebooks_sha256"))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None, limit: int = 512) -> DataFrame:
    """How many tokens every document has, and whether that is over ``limit``."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                          prefix_counts(spark, F.col("text"), file).alias("counts"))
    n_tokens = F.element_at("counts", -1).cast("long")
    return counted.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle manifest of all documents, a tree for each language, and whether it vouches for every document.

    To show that it notices changes, a third of the documents are checked with their text in lower case.
    """
    def digest(text):
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    docs = documents(spark, folder).select(
        "doc_id", "lang", digest(F.col("text")).alias("leaf"), F.when(remainder(3) == 0, digest(lowered)).alias("changed"))
    proved = prove_rows(docs, F.col("lang"), F.col("doc_id"), F.col("leaf"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step.before, step.after)), "")
    return proved.select(
        "carried.doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold_proof(F.coalesce("carried.changed", "digest"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
