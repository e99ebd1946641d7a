"""A directory of versioned Parquet tables that supports appends and overwrites using immutable files.

A table may start as a plain Parquet table. Each later write is one Spark job with its own output directory::

    <store>/drug_totals.parquet
    <store>/drug_totals/version=3/mode=append/period=202305/part-....parquet

A write is committed once Spark creates its ``_SUCCESS`` marker. Output from a failed job is therefore
never visible to readers, and a plan can write to the table it reads from.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from medtally.sources import folders
from medtally.sources.staging import Staging, new_staging_path
from medtally.tables import Table

APPEND = "append"
REPLACE = "replace"
REPLACE_PARTITIONS = "replace_partitions"

UPSERTS_BEFORE_COMPACTION = 16

# With one open writer per output partition, a task can skip sorting its rows. Above this limit it falls back to a sort.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = "64"


class Commit(NamedTuple):
    """A committed write to a table."""

    version: int
    mode: str
    path: str


class Store:
    """The tables stored in ``folder``. Each table supports only one writer at a time.

    If ``base`` is set, this is a shallow clone of the store at that path: reads include the base tables,
    and writes go only to ``folder``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, base: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.base = base

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open the store in ``folder``, which must exist."""
        if not folders.is_folder(spark, folder):
            raise FileNotFoundError(f"There is no folder of tables at {folder}.")
        return cls(spark, folder)

    @classmethod
    def copy_of(cls, spark: SparkSession, base: str) -> Self:
        """Create a writable shallow clone in the cluster's shared directory. No data files are copied."""
        return cls(
            spark, new_staging_path(spark, "store"), cls.open(spark, base).folder
        )

    def read(
        self, table: Table, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current rows of ``table``, optionally limited to the given partitions."""
        commits = self._writes(table)
        plain_path = self.plain_path(table)
        if table.key:
            return self._latest_rows(table, commits, partitions)
        paths, replaced_partitions = self._current_folders(table, commits, partitions)
        if any(commit.mode == REPLACE for commit in commits) or not folders.exists(
            self.spark, plain_path
        ):
            if table.is_required and not commits:
                raise FileNotFoundError(
                    f"The store has no {table.name} table; expected it at {plain_path}."
                )
            return self._scan(table, paths)
        initial_df = self._scan(table, [plain_path])
        if partitions is not None:
            initial_df = initial_df.filter(table.in_partitions(partitions))
        if replaced_partitions:
            initial_df = initial_df.filter(~table.in_partitions(replaced_partitions))
        return initial_df.unionByName(self._scan(table, paths)) if paths else initial_df

    def snapshot(self, table: Table, staging: Staging) -> DataFrame:
        """Return a snapshot of ``table``. Data files are immutable, so later writes do not affect it."""
        return self.read(table)

    def added(
        self,
        table: Table,
        partitions: Collection[int] | None = None,
        after: int | None = None,
    ) -> DataFrame:
        """Return the current rows written after version ``after``; by default, all those written to ``folder``."""
        if after is None:
            return Store(self.spark, self.folder).added(table, partitions, after=0)
        commits = [commit for commit in self._writes(table) if commit.version > after]
        paths, _ = self._current_folders(table, commits, partitions)
        return self._scan(table, paths)

    def version(self, table: Table) -> int:
        """Return the latest committed version of ``table``, or 0 if there is none."""
        return max((commit.version for commit in self._writes(table)), default=0)

    def only_appended(self, table: Table, after: int) -> bool:
        """Return whether every commit to ``table`` since version ``after`` was an append."""
        return all(
            commit.mode == APPEND
            for commit in self._writes(table)
            if commit.version > after
        )

    def replaced(self, table: Table, after: int = 0) -> set[int] | None:
        """Return the partitions overwritten since version ``after``, or None if the whole table was overwritten."""
        commits = [
            commit
            for commit in self._writes(table)
            if commit.version > after and commit.mode != APPEND
        ]
        return (
            None
            if any(commit.mode == REPLACE for commit in commits)
            else self._current_folders(table, commits, ())[1]
        )

    def plain_path(self, table: Table) -> str:
        """Return the path of the table's initial, unversioned Parquet data, which may not exist."""
        return f"{self.base or self.folder}/{table.name}.parquet"

    def append(self, table: Table, df: DataFrame) -> None:
        self._write(table, df, APPEND)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._write(table, df, REPLACE)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection[int] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any others listed in ``partitions``.

        Most of these rows come directly from the table's own files, so they are written without a shuffle.
        """
        if table.partitioning is None:
            raise ValueError(f"Table {table.name} has no partitions.")
        self._write(table, df, REPLACE_PARTITIONS, partitions)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert changed rows into a keyed table, compacting periodically to limit read amplification."""
        self.append(table, df)
        if len(self._writes(table)) > UPSERTS_BEFORE_COMPACTION:
            self.compact(table)

    def compact(self, table: Table) -> None:
        """Compact multiple commits into one, so that readers have fewer directories to scan."""
        if len(self._writes(table)) > 1:
            self.replace(table, self.read(table))

    def _write(
        self, table: Table, df: DataFrame, mode: str, partitions: Collection[int] = ()
    ) -> None:
        version = 1 + max([self.version(table), *self._begun(self.folder, table)])
        path = f"{self.folder}/{table.name}/version={version}/mode={mode}"
        for partition in partitions:
            folders.create_folder(
                self.spark, f"{path}/{table.partitioning.name}={partition}"
            )
        df, partition_cols = table.conform(df), []
        if table.partitioning:
            partition_cols = [table.partitioning.name]
            df = df.withColumn(*partition_cols, table.partitioning.value())
            _configure_concurrent_writers(df.sparkSession)
            if mode != REPLACE_PARTITIONS:
                # Rebalance to split skewed partitions and coalesce small ones.
                df = df.hint("rebalance", *partition_cols)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).partitionBy(partition_cols)
        writer.mode("append" if partitions else "errorifexists").parquet(path)

    def _begun(self, folder: str, table: Table) -> dict[int, str]:
        return {
            _parse_partition_value(path): path
            for path in folders.glob(self.spark, f"{folder}/{table.name}/version=*")
        }

    def _writes(self, table: Table) -> list[Commit]:
        """Return the active commits: the last full overwrite and all later ones. Older commits are never opened."""
        commits: list[Commit] = []
        for folder in filter(None, (self.folder, self.base)):
            first_own_version = commits[0].version if commits else math.inf
            for version, path in sorted(
                self._begun(folder, table).items(), reverse=True
            ):
                if version < first_own_version and (
                    markers := folders.glob(self.spark, f"{path}/mode=*/_SUCCESS")
                ):
                    commit_path = markers[0].removesuffix("/_SUCCESS")
                    commits.insert(
                        0, Commit(version, commit_path.rpartition("=")[2], commit_path)
                    )
                    if commits[0].mode == REPLACE:
                        return commits
        return commits

    def _latest_rows(
        self, table: Table, commits: list[Commit], partitions: Collection[int] | None
    ) -> DataFrame:
        value_cols = [name for name in table.columns if name not in table.key]
        scans = [
            self._scan(table, self._current_folders(table, [commit], partitions)[0])
            for commit in commits
        ]
        if len(scans) > 1:
            union_df = reduce(
                DataFrame.union,
                (scan.withColumn("_write", lit(i)) for i, scan in enumerate(scans)),
            )
            latest_df = union_df.groupBy(*table.key).agg(
                max_by(struct(*value_cols), "_write").alias("row")
            )
            scans = [table.conform(latest_df.select(*table.key, "row.*"))]
        return (
            scans[0].dropna(how="all", subset=value_cols)
            if scans
            else table.empty(self.spark)
        )

    def _current_folders(
        self, table: Table, commits: list[Commit], partitions: Collection[int] | None
    ) -> tuple[list[str], set[int]]:
        """Return the requested paths that no later commit has overwritten, and the overwritten partitions.

        Only these paths are passed to Spark, which avoids listing files in the pruned directories.
        """
        if table.partitioning is None:
            return [commit.path for commit in commits], set()
        current_paths, replaced_partitions = [], set()
        for commit in reversed(commits):
            partition_paths = {
                _parse_partition_value(path): path
                for path in folders.glob(self.spark, f"{commit.path}/*=*")
            }
            selected_partitions = (
                partition_paths.keys()
                if partitions is None
                else partition_paths.keys() & partitions
            )
            current_paths += [
                partition_paths[partition]
                for partition in sorted(selected_partitions - replaced_partitions)
            ]
            if commit.mode == REPLACE_PARTITIONS:
                replaced_partitions |= partition_paths.keys()
        return current_paths, replaced_partitions

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(table.schema).parquet(*paths)
            if paths
            else table.empty(self.spark)
        )


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read one table from the store in ``folder``, using its declared schema."""
    return Store.open(spark, folder).read(table)


def collect_partition_values(df: DataFrame, table: Table) -> list[int]:
    """Collect the distinct partition values of ``table`` in ``df``. The result is small regardless of row count."""
    return sorted(
        row[0] for row in df.select(table.partitioning.value()).distinct().collect()
    )


def _configure_concurrent_writers(spark: SparkSession) -> None:
    """Set the concurrent writer limit if unset. It is never reset, as a write in another thread may depend on it."""
    if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)


def _parse_partition_value(path: str) -> int:
    return int(path.rpartition("=")[2])
