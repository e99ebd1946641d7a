"""Window functions that scale to arbitrarily large groups.

A standard window processes each group in a single task. These functions range-partition the rows by group and
sort order instead, then join in the state carried over from preceding ranges. Grouping columns must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    least,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from medtally.operators.joins import disable_broadcast
from medtally.sources.staging import materialize


def with_lag(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with ``value`` from the previous row in the group. ``value`` must not be null."""
    partitioned_df = _partition_by_range(df, group_by, order_by)
    range_key = [*group_by, "_range"]
    last_values = partitioned_df.groupBy(range_key).agg(
        max_by(value, struct(*order_by)).alias("_last")
    )
    carry_over = lag("_last").over(Window.partitionBy(*group_by).orderBy("_range"))
    joined_df = partitioned_df.join(
        disable_broadcast(last_values.select(*range_key, carry_over.alias("_handed"))),
        range_key,
        "left",
    )
    previous = coalesce(
        lag(value).over(Window.partitionBy(range_key).orderBy(*order_by)),
        col("_handed"),
    )
    return joined_df.withColumn(name, previous).drop("_range", "_handed")


def with_running_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the running sum of ``value`` within each group. ``value`` must not be null."""
    return _with_running_aggregate(
        df,
        group_by,
        order_by,
        {name: value},
        F.sum,
        lambda local_sum, offset: local_sum + coalesce(offset, lit(0)),
    )


def with_running_min(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add a column per keyword argument with its running minimum within each group, ignoring nulls."""
    return _with_running_aggregate(df, group_by, order_by, values, F.min, least)


def _with_running_aggregate(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    values: dict[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    partitioned_df = _partition_by_range(df, group_by, order_by)
    range_key = [*group_by, "_range"]
    range_aggs = partitioned_df.groupBy(range_key).agg(
        *(aggregate(value).alias(name) for name, value in values.items())
    )
    preceding_ranges = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = struct(
        *(aggregate(name).over(preceding_ranges).alias(name) for name in values)
    )
    joined_df = partitioned_df.join(
        disable_broadcast(range_aggs.select(*range_key, carry_over.alias("_handed"))),
        range_key,
    )
    running_window = (
        Window.partitionBy(range_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        name: combine(aggregate(value).over(running_window), col("_handed")[name])
        for name, value in values.items()
    }
    return joined_df.withColumns(running_cols).drop("_range", "_handed")


def _partition_by_range(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
