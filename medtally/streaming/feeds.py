"""Helpers for opening file streams and processing their micro-batches."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull
from pyspark.sql.datasource import DataSource
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from medtally.operators.joins import union_all
from medtally.sources import folders
from medtally.sources.inbox import Inbox, folder_inbox, is_parquet_inbox, parquet_inbox
from medtally.sources.staging import Staging
from medtally.sources.store import Store
from medtally.streaming.sources import CommitSource, FolderListingSource
from medtally.tables import INBOX_FILES, FactTable, Table


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger and batch size settings for a stream.

    Attributes:
        interval: How often to poll for new files, such as ``"5 minutes"``. If unset, the job processes
            all available data and stops, so that a scheduler can restart it later.
        max_files: Maximum number of files per batch. The rest are deferred to later batches.
    """

    interval: str | None = None
    max_files: int | None = None


AVAILABLE_NOW = TriggerOptions()


def stream_table(
    spark: SparkSession,
    path: str,
    table: Table,
    trigger: TriggerOptions = AVAILABLE_NOW,
) -> DataFrame:
    """Stream rows from the Parquet files at ``path``, which can be a directory, a glob pattern or a single file."""
    reader = _create_stream_reader(spark, trigger).schema(table.schema)
    if folders.exists(spark, path) and not folders.is_folder(spark, path):
        # The file source rejects a single file path, so use a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def stream_facts(
    store: Store, table: FactTable, trigger: TriggerOptions = AVAILABLE_NOW
) -> DataFrame:
    """Stream a table's unversioned facts together with its commit notifications, for ``read_fact_changes``."""
    spark = store.spark
    plain_path = store.plain_path(table)
    table_paths = [
        folders.qualify_path(spark, f"{root}/{table.name}")
        for root in (store.base, store.folder)
        if root
    ]
    commits_df = _read_custom_stream(
        spark, CommitSource, folders=json.dumps(table_paths)
    )
    return (
        union_all([stream_table(spark, plain_path, table, trigger), commits_df])
        if folders.exists(spark, plain_path)
        else commits_df
    )


class FactChanges(NamedTuple):
    """New facts that are still current (``arrived``) and overwritten partitions (``replaced``; None means all)."""

    arrived: DataFrame
    replaced: set[int] | None


def read_fact_changes(
    batch_df: DataFrame, store: Store, table: FactTable, staging: Staging
) -> FactChanges:
    """Return the table changes for a ``stream_facts`` batch. The result may also include later commits."""
    batch_df = staging.save(batch_df)
    replaced_partitions = store.replaced(table)
    plain_df = table.conform(batch_df.filter(isnull("written_after")))
    plain_df = (
        table.empty(store.spark)
        if replaced_partitions is None
        else plain_df.filter(~table.in_partitions(replaced_partitions))
    )
    if (after_version := batch_df.agg(F.min("written_after")).first()[0]) is None:
        return FactChanges(plain_df, set())
    return FactChanges(
        plain_df.unionByName(store.added(table, after=after_version)),
        store.replaced(table, after_version),
    )


def stream_inbox(
    spark: SparkSession, inbox: str, trigger: TriggerOptions = AVAILABLE_NOW
) -> DataFrame:
    """Stream incoming inbox files for ``arrivals``. Files must be moved into a folder inbox atomically."""
    if is_parquet_inbox(inbox):
        return stream_table(spark, inbox, INBOX_FILES, trigger)
    return _read_custom_stream(
        spark, FolderListingSource, folder=folders.qualify_path(spark, inbox)
    )


def arrivals(batch_df: DataFrame, inbox: str, staging: Staging) -> Inbox:
    """Return the files in a ``stream_inbox`` batch. Some may repeat from earlier batches with the same ``delivery``."""
    if is_parquet_inbox(inbox):
        return parquet_inbox(batch_df)
    return folder_inbox(
        folders.qualify_path(batch_df.sparkSession, inbox), staging.save(batch_df)
    )


def start(
    stream_df: DataFrame,
    name: str,
    store: Store,
    handle_batch: Callable[[DataFrame, int], None],
    trigger: TriggerOptions = AVAILABLE_NOW,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the streaming job ``name``, or resume it from its checkpoint in ``store``."""
    trigger_kwargs = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .trigger(**trigger_kwargs)
    )
    return writer.option(
        "checkpointLocation", f"{store.folder}/stream_progress/{name}"
    ).start()


def _read_custom_stream(
    spark: SparkSession, source: type[DataSource], **options: str
) -> DataFrame:
    spark.dataSource.register(source)
    return spark.readStream.format(source.name()).options(**options).load()


def _create_stream_reader(
    spark: SparkSession, trigger: TriggerOptions
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", trigger.max_files)
        if trigger.max_files
        else reader
    )
