"""Join and union helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
)

BLOOM_FILTER_LOG2_SIZE = 21

_KEY_HASH = "_key_hash"
_HASHES_PER_KEY = 3


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that a hot key in ``left`` can be split across tasks.

    ``right`` is broadcast only if it is below ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both
    sides are shuffled, and adaptive query execution (AQE) splits skewed partitions. AQE skips this
    optimization if the join shares a shuffle with an aggregation on the same key, so the key's hash is
    added to the join keys to force a separate shuffle.
    """
    key_hash = _hash_join_key(left, on)
    left = left.withColumn(_KEY_HASH, key_hash)
    right = right.withColumn(_KEY_HASH, key_hash)
    return left.join(right, [_KEY_HASH, *on], how).drop(_KEY_HASH)


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that scales with the number of reports or facts.

    This data compresses so well that Spark's file-size estimate could lead it to broadcast millions of rows.
    """
    return rows.hint("merge")


def split_by_bloom_filter(
    rows: DataFrame, wanted: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches with ``wanted`` and definite non-matches.

    Keys are hashed into ``2 ** BLOOM_FILTER_LOG2_SIZE`` buckets and only occupied buckets are broadcast.
    This bounds the broadcast size, but the false positive rate grows with the number of keys in ``wanted``.
    """
    bucket = shiftrightunsigned(_hash_join_key(rows, on), 64 - BLOOM_FILTER_LOG2_SIZE)
    bloom_df = broadcast(wanted.select(bucket.alias(_KEY_HASH)).distinct())
    bucketed_df = rows.withColumn(_KEY_HASH, bucket)
    return tuple(
        bucketed_df.join(bloom_df, _KEY_HASH, how).drop(_KEY_HASH)
        for how in ("left_semi", "left_anti")
    )


def fine_sieve(
    rows: DataFrame, wanted: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches using a blocked Bloom filter.

    Use this when ``wanted`` has millions of keys, which would saturate ``split_by_bloom_filter``.
    Each bucket holds a 64-bit word in which every key sets a few bits. The number of broadcast buckets
    is unchanged, but the false positive rate is only about 1% at ten million keys.
    """
    key_hash = _hash_join_key(rows, on)
    bucket = shiftrightunsigned(key_hash, 64 - BLOOM_FILTER_LOG2_SIZE)
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_HASHES_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    bitmask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_df = broadcast(
        wanted.groupBy(bucket.alias("_slot")).agg(bit_or(bitmask).alias("_marked"))
    )
    might_match = (bucket == col("_slot")) & (
        col("_marked").bitwiseOR(bitmask) == col("_marked")
    )
    return tuple(
        rows.join(bloom_df, might_match, how) for how in ("left_semi", "left_anti")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def ensure_min_parallelism(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition ``df`` only if it has fewer partitions than Spark's default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *unique_key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def _hash_join_key(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Hash ``columns`` after casting them to their types in ``rows``, so both join sides hash identically."""
    types = dict(rows.dtypes)
    return expr(
        "xxhash64({})".format(
            ", ".join(f"CAST({name} AS {types[name]})" for name in columns)
        )
    )
