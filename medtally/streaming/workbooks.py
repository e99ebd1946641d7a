"""Streaming jobs that ingest or validate workbooks as they arrive."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, count, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from medtally.layouts import FACT_LAYOUTS, Layout, sheet_names
from medtally.plans.checks import DEFAULT_OPTIONS, LoadOptions, resolve_against_store
from medtally.plans.ingest import ingest_files
from medtally.plans.routing import route_files
from medtally.sources.inbox import is_parquet_inbox
from medtally.sources.staging import Staging
from medtally.sources.store import Store
from medtally.sources.workbooks import decode_workbooks
from medtally.streaming.feeds import (
    AVAILABLE_NOW,
    TriggerOptions,
    arrivals,
    start,
    stream_inbox,
)
from medtally.tables import Table

VALID = "valid"

VERDICT_COUNTS = Table(
    "verdict_counts",
    {
        "target": "string",
        "verdict": "string",
        "record_count": "bigint",
        "file_count": "bigint",
    },
)

# Each file's contribution to VERDICT_COUNTS, based on its latest delivery.
FILE_VERDICTS = Table(
    "file_verdicts",
    {
        "file_name": "string",
        "delivery": "string",
        "verdicts": "array<struct<target: string, verdict: string, record_count: bigint>>",
    },
    key=("file_name",),
)


def start_ingestion(
    inbox: str,
    store: Store,
    options: LoadOptions = DEFAULT_OPTIONS,
    trigger: TriggerOptions = AVAILABLE_NOW,
    outbox: str | None = None,
) -> StreamingQuery:
    """Start a stream that ingests workbooks, with the same result as loading them one by one in arrival order.

    Each batch is still loaded in bulk: arrival order determines which record is kept for each key, and the
    first file for which a new facility is known. The manifest prevents a replayed batch from loading twice.
    A file redelivered under the same name is treated as a new arrival, regardless of its content.
    """
    options = replace(options, by_arrival=True)
    max_files = None if is_parquet_inbox(inbox) else trigger.max_files

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        with Staging(store.spark) as staging:
            batch_inbox, has_more = arrivals(batch_df, inbox, staging), True
            while has_more:
                entries_df = ingest_files(
                    batch_inbox, store, options, max_files=max_files
                )
                if outbox is not None:
                    route_files(batch_inbox, store, outbox)
                has_more = max_files and entries_df.count() == max_files

    return start(
        stream_inbox(store.spark, inbox, trigger),
        "ingestion",
        store,
        ingest_batch,
        trigger,
    )


def start_verdict_counts(
    inbox: str,
    store: Store,
    layouts: Sequence[Layout] = FACT_LAYOUTS,
    trigger: TriggerOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a stream that maintains ``VERDICT_COUNTS``: counts of valid records, and of invalid records by reason.

    Records are validated but not loaded. A redelivered file is counted once, using its latest content.
    """

    def update_counts(batch_df: DataFrame, _: int) -> None:
        with Staging(store.spark) as staging:
            batch_inbox = arrivals(batch_df, inbox, staging)
            processed_df = store.read(FILE_VERDICTS)
            pending_df = staging.save(
                batch_inbox.listing.join(
                    processed_df, ["file_name", "delivery"], "left_anti"
                )
            )
            if (files_df := batch_inbox.for_decoding(pending_df)) is not None:
                decoded_df = staging.save(
                    decode_workbooks(
                        files_df, sheet_names(layouts), folder=batch_inbox.folder
                    )
                )
                verdicts_df = _count_verdicts_by_file(
                    resolve_against_store(decoded_df, store, layouts, staging)
                )
                store.upsert(
                    FILE_VERDICTS, pending_df.join(verdicts_df, "file_name", "left")
                )
        grouped = (
            store.read(FILE_VERDICTS)
            .select(inline("verdicts"))
            .groupBy("target", "verdict")
        )
        agg_exprs = F.sum("record_count").alias("record_count"), count("*").alias(
            "file_count"
        )
        store.replace(VERDICT_COUNTS, grouped.agg(*agg_exprs))

    return start(
        stream_inbox(store.spark, inbox, trigger),
        VERDICT_COUNTS.name,
        store,
        update_counts,
        trigger,
    )


def _count_verdicts_by_file(records_df: DataFrame) -> DataFrame:
    return (
        records_df.groupBy(
            "file_name", "target", coalesce("reason", lit(VALID)).alias("verdict")
        )
        .agg(count("*").alias("record_count"))
        .groupBy("file_name")
        .agg(
            collect_list(struct("target", "verdict", "record_count")).alias("verdicts")
        )
    )
