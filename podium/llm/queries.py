"""Each operator applied to its whole table. Every function takes a session and the folder that
holds the input tables (``<folder>/<table>.parquet``) and returns a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.alignment import align_tokens, read_pieces
from podium.llm.decontamination import contained_items
from podium.llm.language import fit_languages, identify_languages
from podium.llm.licenses import license_spans
from podium.llm.near_duplicates import near_duplicates
from podium.llm.packing import pack_sequences
from podium.llm.quality import document_statistics, fit_quality, score_quality
from podium.llm.repeated_text import without_repeats
from podium.llm.secrets import secret_spans
from podium.llm.similar_vectors import similar_vectors
from podium.llm.tables import fold, saved
from podium.llm.tokens import count_tokens, read_vocabulary, section_tokens


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labelled ones."""
    described = saved(document_statistics(_table(spark, tables_dir, "documents")), "statistics")
    held_out = fold(F.col("doc_id"), 4) == 2
    labels = _table(spark, tables_dir, "labels").select("doc_id", "quality")
    scorer = fit_quality(described.where(~held_out).join(labels, "doc_id"))
    return score_quality(described, scorer).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, one row per document and item."""
    return contained_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, and all spans with a digest."""
    found = secret_spans(_table(spark, tables_dir, "documents"))
    of = lambda kind: F.size(F.filter("secrets", lambda span: span.kind == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)), ",")
    known = F.filter("secrets", lambda span: span.kind != "entropy")
    return found.select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, followed by one token that ends it, placed in training sequences."""
    counts = count_tokens(_table(spark, tables_dir, "documents"), read_vocabulary())
    return pack_sequences(counts.select("doc_id", (F.col("n_tokens") + 1).alias("size")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by the similarity of their two-word shingles, one row each."""
    return near_duplicates(_table(spark, tables_dir, "documents"), width=2)


def repeated_document_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without text of 100 bytes or more that occurs earlier."""
    found = without_repeats(_table(spark, tables_dir, "documents"))
    size = F.octet_length("kept") + F.col("n_removed")
    return found.select("doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    documents = _table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    found = identify_languages(documents, fit_languages(documents.where(~held_out)))
    return found.select("row.*", "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of equal label grouped by their cosine, one row each."""
    return similar_vectors(_table(spark, tables_dir, "embeddings"))


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, each document encoded once as a whole."""
    return section_tokens(_table(spark, tables_dir, "documents"), read_vocabulary())


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document: counts, places and labels."""
    found = license_spans(_table(spark, tables_dir, "documents"))
    exact = F.filter("spans", lambda span: span.exact)
    places, label = exact.getField("first_word"), lambda spans: F.concat_ws(",", F.array_sort(F.array_distinct(spans.getField("label"))))
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        label(exact).alias("base_labels"), label(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.col("spans").getField("score")), F.lit(0.0)).alias("score"))


def _digest(groups: bytes) -> str:
    return hashlib.sha256(groups).hexdigest() if groups else ""


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with a digest of the groups."""
    found = align_tokens(_table(spark, tables_dir, "documents"), read_vocabulary(), read_pieces(), note=_digest).documents
    return found.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
