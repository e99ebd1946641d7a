"""Spark helpers shared by the corpus operators: row keys, derived columns and intermediate tables."""

from __future__ import annotations

import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    xxhash64,
)

from medtally.llm.arrays import SLICE_BYTES, iter_text_slices
from medtally.sources.staging import Staging

Built = TypeVar("Built")

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3_800_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_saved_cleanup_settings: dict[SparkSession, str] = {}


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def row_key(id_column: str = "doc_id") -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    return F.struct(col(id_column).alias("id"), xxhash64("text").alias("text_hash"))


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a non-null text column in slices of about ``slice_bytes``.

    Sets a small Arrow batch size limit on the session unless one is already configured. Spark's default
    is 64 MB, and the JVM and every worker keep several off-heap copies of each batch.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_LIMIT, None) is None:
        conf.set(_BATCH_LIMIT, _BATCH_BYTES)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_slices(texts, slice_bytes))
            pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, return_type)(text)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names.

    The fields are expanded with a generator, which blocks filter pushdown, so ``struct`` is evaluated only once.
    """
    temp_column = temp_column_name()
    df = df.withColumn(temp_column, struct)
    return (
        df.drop(*df.schema[temp_column].dataType.names)
        .select("*", inline(array(temp_column)))
        .drop(temp_column)
    )


def left_join_by_key(df: DataFrame, lookup: DataFrame, key: Column) -> DataFrame:
    """Left join ``df`` to ``lookup``, whose ``key`` column must be unique. Unmatched rows get nulls."""
    temp_column = temp_column_name()
    lookup = lookup.withColumnRenamed("key", temp_column)
    return (
        df.withColumn(temp_column, key)
        .drop(*lookup.drop(temp_column).columns)
        .join(lookup, temp_column, "left")
        .drop(temp_column)
    )


def anti_join_by_key(df: DataFrame, excluded: DataFrame, key: Column) -> DataFrame:
    """Return the rows whose key is not in the ``key`` column of ``excluded``."""
    temp_column = temp_column_name()
    return (
        df.withColumn(temp_column, key)
        .join(excluded.select(col("key").alias(temp_column)), temp_column, "left_anti")
        .drop(temp_column)
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Built]
) -> Callable[[], Built]:
    """Wrap ``factory`` so that each Python worker caches its result for the job's later tasks.

    Workers retain a job's broadcast variables between tasks, so an empty broadcast list serves as the cache.
    A new worker builds its own instance.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Built:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


class Workspace(Staging):
    """Staging for large multi-step jobs that releases a table's upstream shuffle files once it is saved.

    They would otherwise stay on the executors' disks until the next garbage collection.
    """

    def save(self, df: DataFrame) -> DataFrame:
        with _shuffle_cleanup_enabled(df.sparkSession):
            return super().save(df)


def checkpoint_result(df: DataFrame) -> DataFrame:
    """Save a job's result so that it outlives the job's workspace."""
    return Workspace(df.sparkSession).save(df)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable Spark's shuffle file cleanup, restoring the previous setting when the last thread exits."""
    with _cleanup_lock:
        if not _cleanup_ref_counts[spark]:
            _saved_cleanup_settings[spark] = spark.conf.get(_SHUFFLE_CLEANUP)
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
        _cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_ref_counts[spark] -= 1
            if not _cleanup_ref_counts[spark]:
                del _cleanup_ref_counts[spark]
                spark.conf.set(_SHUFFLE_CLEANUP, _saved_cleanup_settings.pop(spark))
