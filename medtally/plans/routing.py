"""Route processed workbooks to an outbox for senders to collect, with an error log for each failed one.

Each run writes to its own folders, so a resubmitted workbook never overwrites the
earlier copy::

    <outbox>/run-00001/completed/<file name>
    <outbox>/run-00001/failed/<file name>
    <outbox>/run-00001/failed/Failed_<file name>.log

The store's ``FILE_STATES`` table tracks each file's current location.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    encode,
    explode,
    format_string,
    isnotnull,
    lit,
    md5,
    sha2,
    when,
)

from medtally.functions.messages import single_line
from medtally.operators.joins import skew_safe_join, ensure_min_parallelism
from medtally.operators.outcomes import COMPLETED, FAILED
from medtally.plans.concurrency import run_concurrently
from medtally.plans.journal import summarize_file_history, latest_entries
from medtally.sources import folders
from medtally.sources.files import file_summary, write_files
from medtally.sources.inbox import Inbox
from medtally.sources.staging import Staging
from medtally.sources.store import Store
from medtally.tables import FILE_STATES, MANIFEST, REJECTS


def route_files(inbox: Inbox, store: Store, outbox: str) -> None:
    """Copy loaded workbooks that are not yet routed to the outbox, and record their states. This is idempotent.

    A workbook that was deleted or replaced before routing still gets its log and state record.
    """
    root = folders.qualify_path(store.spark, outbox)
    is_routed = coalesce(col("filed_in").startswith(f"{root}/"), lit(False)).alias(
        "is_filed"
    )
    states = store.read(FILE_STATES).select("file_name", "run_no", is_routed)
    manifest_columns = ("file_name", "delivery", "sha256", "run_no", "attempt_id")
    entries = _read_routing_entries(store).select(
        *manifest_columns, "name", _folder().alias("folder")
    )
    entries = entries.join(states, ["file_name", "run_no"], "left")
    entries = entries.join(inbox.listing, ["file_name", "delivery"], "left")
    with Staging(store.spark) as staging:
        pending = staging.save(
            entries.filter(
                "is_filed IS NULL OR NOT is_filed AND size_bytes IS NOT NULL"
            )
        )
        if pending.isEmpty():
            return
        output_dfs = [_log_lines(store, pending)]
        if (
            workbooks := inbox.fetch(pending.filter(isnotnull("size_bytes")))
        ) is not None:
            verified_workbooks = workbooks.filter(
                sha2("file_bytes", 256) == col("sha256")
            )
            output_dfs.append(
                verified_workbooks.withColumnRenamed("file_bytes", "content")
            )
        run_concurrently(
            store.spark, *(partial(write_files, df, root) for df in output_dfs)
        )
        store.upsert(
            FILE_STATES,
            summarize_file_history(store).join(
                _inspect_outbox(pending, root), "file_name"
            ),
        )


def list_routed_workbooks(store: Store, outbox: str) -> DataFrame:
    """Look for each recorded workbook in its run's completed and failed folders, and return metadata for those found."""
    root = folders.qualify_path(store.spark, outbox)
    candidate_locations = _read_routing_entries(store).withColumn(
        "status", explode(lit([COMPLETED, FAILED]))
    )
    file_summaries = candidate_locations.select(
        "file_name",
        "status",
        file_summary(root, _folder(), col("name")).alias("workbook"),
        file_summary(root, _folder(), _log_name()).alias("log"),
    )
    has_log = isnotnull("log") & (col("status") == FAILED)
    return file_summaries.filter(isnotnull("workbook")).select(
        "file_name",
        col("status").alias("folder"),
        "workbook.size_bytes",
        "workbook.sha256",
        when(has_log, _log_name()).alias("log_name"),
        when(has_log, col("log.lines")).otherwise(0).alias("log_lines"),
    )


def _log_lines(store: Store, entries: DataFrame) -> DataFrame:
    """Build sorted error log lines, partitioned so that a single task writes each log file.

    The sort can spill to disk, and a log's line count is bounded by its workbook's cell count.
    """
    line = encode(concat(single_line("message"), lit("\n")), "utf-8")
    return (
        skew_safe_join(store.read(REJECTS), entries, ["attempt_id", "file_name"])
        .withColumns({"name": _log_name(), "content": line})
        .repartition("name")
        .sortWithinPartitions("name", "sheet_name", "row_no", "col_no")
    )


def _inspect_outbox(entries: DataFrame, root: str) -> DataFrame:
    """Read each entry's actual checksum, log line count and location from the outbox."""
    folder = col("folder")
    file_summaries = ensure_min_parallelism(entries, "file_name").withColumns(
        {
            "workbook": file_summary(root, folder, col("name")),
            "log": file_summary(root, folder, _log_name()),
        }
    )
    return file_summaries.select(
        "file_name",
        "workbook.sha256",
        when(folder.endswith(FAILED), col("log.lines")).otherwise(0).alias("log_lines"),
        when(isnotnull("workbook"), concat(lit(f"{root}/"), folder)).alias("filed_in"),
    )


def _read_routing_entries(store: Store) -> DataFrame:
    """Read the latest manifest entries, adding each file's output ``name``.

    This is the original file name, with a hash suffix if a resubmitted log would collide with a new log.
    """
    entries = latest_entries(store)
    logs = store.read(MANIFEST).filter(col("status") == FAILED)
    logs = logs.select(
        "run_no",
        "status",
        _log_name().alias("file_name"),
        md5("file_name").alias("suffix"),
    )
    with_suffix = entries.join(logs, ["run_no", "status", "file_name"], "left")
    return with_suffix.withColumn("name", concat_ws("~", "file_name", "suffix"))


def _folder() -> Column:
    return format_string("run-%05d/%s", "run_no", "status")


def _log_name() -> Column:
    return format_string("Failed_%s.log", "file_name")
