"""Turns raw documents into packed training sequences, one written table after another.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before
kept and the folder of the input tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.decontamination import contained_items
from podium.llm.language import UNDETERMINED, fit_languages, identify_languages
from podium.llm.near_duplicates import near_duplicates
from podium.llm.packing import pack_sequences
from podium.llm.secrets import redacted, secret_spans
from podium.llm.tables import light, saved
from podium.llm.tokens import count_tokens, read_vocabulary

#: With a smaller share of familiar trigrams a text is in none of the known languages. Texts in a
#: known language that weren't learned from all had more.
LEAST_FAMILIARITY = 0.55


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id isn't listed; documents without an id stay."""
    return docs.join(light(saved(ids.select("doc_id").distinct(), "ids")), "doc_id", "left_anti").select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a recognisable language and notes the language of the others. If no
    language can be learned from the documents, all that have a letter stay as they are."""
    model = fit_languages(docs)
    if not model.held.any():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model, keep=tuple(docs.columns))
    found = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("familiarity") >= LEAST_FAMILIARITY))
    return found.select([F.col("lang_pred").alias(name) if name == "lang" else F.col(f"row.`{name}`") for name in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    return _without(docs, contained_items(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a mark; every document stays."""
    secrets = max(docs.columns, key=len) + "_secrets"  # clashes with no column
    found = secret_spans(docs, into=secrets)
    text = redacted(F.col("text"), F.col(secrets))
    length = F.when(F.size(secrets) > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return found.withColumn("text", text).withColumn("n_chars", length).select(docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places every document, followed by one token that ends it, in training sequences."""
    return pack_sequences(count_tokens(docs, read_vocabulary()).select("doc_id", (F.col("n_tokens") + 1).alias("size")))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
