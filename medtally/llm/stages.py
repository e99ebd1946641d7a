"""Corpus preparation stages. Each takes ``(spark, docs, data_dir)`` and processes all of ``docs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from medtally.llm.decontamination import drop_contaminated, find_contamination
from medtally.llm.frames import temp_column_name
from medtally.llm.inputs import load_piece_model, table
from medtally.llm.jaccard import drop_near_duplicates
from medtally.llm.languages import filter_by_language, train_language_model
from medtally.llm.personal_data import redact_personal_data
from medtally.llm.pieces import encode_pieces


def filter_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language is not represented among the labeled documents."""
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents contaminated with items from the ``benchmark`` table in ``data_dir``."""
    return drop_contaminated(
        docs, find_contamination(docs, table(spark, data_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for rows whose text changed."""
    original_col = temp_column_name()
    redacted = redact_personal_data(docs.withColumn(original_col, col("text")))
    n_chars = when(col("text") != col(original_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece token ``ids`` and token count, ``n_tokens``."""
    return (
        encode_pieces(docs, load_piece_model())
        .withColumn("n_tokens", size("ids").cast("bigint"))
        .drop("text")
    )
