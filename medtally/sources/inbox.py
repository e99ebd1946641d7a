"""Inbox sources: a flat directory of workbooks, or a Parquet table of workbook files.

A path ending in ``.parquet`` is read as a table. Prefer a table for millions of workbooks, since it
avoids listing a very large directory.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, octet_length, sha2, struct

from medtally.operators.joins import split_by_bloom_filter
from medtally.sources import folders
from medtally.sources.files import file_content, resolve_arrow_path
from medtally.tables import INBOX_FILES

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = (
    "file_name string, modified_at timestamp_ntz, delivery string, size_bytes bigint"
)

# A task's workbooks may reach Python as one batch, copied several times in memory. This size takes seconds to decode.
_BYTES_PER_TASK = 4 << 20


@dataclass(frozen=True)
class Inbox:
    """Inbox file metadata, kept separate from file contents so that only requested files are transferred.

    Attributes:
        listing: One ``LISTING_SCHEMA`` row per file name. ``delivery`` is a version ID that changes on resubmission.
        attach: Adds ``file_bytes`` to listing rows, using the given number of partitions.
        folder: The directory containing the files, or None for a Parquet inbox.
    """

    listing: DataFrame
    attach: Callable[[DataFrame, int], DataFrame]
    folder: str | None = None

    def fetch(self, wanted: DataFrame) -> DataFrame | None:
        """Add ``file_bytes`` to the given listing rows, dropping missing files. Return None if ``wanted`` is empty."""
        return (
            self.attach(wanted, num_tasks)
            if (num_tasks := estimate_task_count(wanted))
            else None
        )

    def for_decoding(self, wanted: DataFrame) -> DataFrame | None:
        """Like ``fetch``, but defer reads for a directory inbox so that the decoder opens one file at a time."""
        if self.folder is None:
            return self.fetch(wanted)
        return (
            wanted.repartition(num_tasks, "file_name")
            if (num_tasks := estimate_task_count(wanted))
            else None
        )


def estimate_task_count(files: DataFrame) -> int:
    """Estimate from ``size_bytes`` the tasks needed to use all cores at a few megabytes per task; 0 if no files."""
    num_files, total_bytes = files.agg(count("*"), F.sum("size_bytes")).first()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return max(
        min(num_files, parallelism), math.ceil((total_bytes or 0) / _BYTES_PER_TASK)
    )


def is_parquet_inbox(inbox: str) -> bool:
    return inbox.rstrip("/").endswith(".parquet")


def open_inbox(spark: SparkSession, inbox: str) -> Inbox:
    """Open a directory or table as an inbox, including files of any name or size. Subdirectories are ignored."""
    if is_parquet_inbox(inbox):
        return parquet_inbox(spark.read.schema(INBOX_FILES.schema).parquet(inbox))
    if not folders.is_folder(spark, inbox):
        raise FileNotFoundError(f"There is no inbox folder at {inbox}.")
    folder = folders.qualify_path(spark, inbox)
    return folder_inbox(
        folder,
        spark.range(1, numPartitions=1).mapInArrow(
            lambda _: list_folder(folder), LISTING_SCHEMA
        ),
    )


def parquet_inbox(files: DataFrame) -> Inbox:
    """Build an inbox from ``INBOX_FILES`` rows, keeping the latest per file name to match directory overwrites."""
    version_id = concat_ws(
        "/", col("modified_at").cast("string"), sha2("file_bytes", 256)
    )
    versions = files.withColumns(
        {
            "delivery": version_id,
            "size_bytes": octet_length("file_bytes").cast("bigint"),
        }
    )
    latest = versions.groupBy("file_name").agg(
        F.max(struct("modified_at", "delivery", "size_bytes")).alias("latest")
    )

    def attach_content(wanted: DataFrame, num_partitions: int) -> DataFrame:
        keys = ["file_name", "delivery"]
        candidates = split_by_bloom_filter(versions, wanted, ["file_name"])[0].select(
            *keys, "file_bytes"
        )
        return (
            candidates.repartition(num_partitions, *keys)
            .dropDuplicates(keys)
            .join(wanted.hint("shuffle_hash"), keys)
        )

    return Inbox(latest.select("file_name", "latest.*"), attach_content)


def folder_inbox(folder: str, listing: DataFrame) -> Inbox:
    """Build an inbox from the output of ``list_folder``. ``folder`` must be a fully qualified URI."""

    def attach_content(wanted: DataFrame, num_partitions: int) -> DataFrame:
        files = wanted.repartition(num_partitions, "file_name")
        return files.withColumn(
            "file_bytes", file_content(folder, col("file_name"))
        ).dropna(subset="file_bytes")

    return Inbox(listing, attach_content, folder)


def list_folder(folder: str) -> Iterator[pa.RecordBatch]:
    """List a directory's top-level files as ``LISTING_SCHEMA`` batches, sorted by name.

    Files are not opened: ``delivery`` is derived from the modification time and size.
    """
    file_system, path = resolve_arrow_path(folder)
    entries = file_system.get_file_info(FileSelector(path))
    files = [
        file
        for file in entries
        if file.is_file and not _is_hadoop_internal_file(file.base_name)
    ]
    columns = {
        "file_name": pa.array([file.base_name for file in files], pa.string()),
        "modified_at": pa.array(
            [file.mtime_ns // 1_000 for file in files], pa.timestamp("us")
        ),
        "delivery": pa.array(
            [f"{file.mtime_ns}/{file.size}" for file in files], pa.string()
        ),
        "size_bytes": pa.array([file.size for file in files], pa.int64()),
    }
    return iter(pa.table(columns).sort_by("file_name").to_batches(10_000))


def with_digest(files: DataFrame) -> DataFrame:
    """Add the ``sha256`` of each file's content."""
    return files.withColumn("sha256", sha2("file_bytes", 256))


def _is_hadoop_internal_file(name: str) -> bool:
    """Return whether ``name`` is a Hadoop checksum file or incomplete upload, which the inbox excludes."""
    return name.endswith("._COPYING_") or (
        name.startswith(".") and name.endswith(".crc")
    )
