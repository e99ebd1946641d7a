"""Queries that run the streaming jobs until all available input in a data directory is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medtally.plans.journal import summarize_inserts_by_file
from medtally.sources.store import Store
from medtally.streaming import facts, workbooks
from medtally.tables import INBOX_FILES


def ingest_inbox_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox in arrival order and count inserted rows by file and record type."""
    store = Store.copy_of(spark, data_dir)
    workbooks.start_ingestion(store.plain_path(INBOX_FILES), store).awaitTermination()
    return summarize_inserts_by_file(store)


def stream_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of valid records and of rejected records by reason."""
    store = Store.copy_of(spark, data_dir)
    workbooks.start_verdict_counts(
        store.plain_path(INBOX_FILES), store
    ).awaitTermination()
    return store.read(workbooks.VERDICT_COUNTS)


def stream_monthly_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain national consumption per drug and month, handling late and duplicate facts."""
    store = Store.copy_of(spark, data_dir)
    facts.start_monthly_consumption(store).awaitTermination()
    return store.read(facts.MONTHLY_CONSUMPTION)


def stream_latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest stock per facility and drug. Late reports never overwrite newer values."""
    store = Store.copy_of(spark, data_dir)
    facts.start_current_stock(store).awaitTermination()
    return store.read(facts.CURRENT_STOCK)
