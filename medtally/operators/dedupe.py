"""Deduplicate records by key, within a batch and against stored rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, isnull, struct, upper

from medtally.functions.logic import all_of, any_of
from medtally.operators.joins import fine_sieve, disable_broadcast
from medtally.sources.staging import Staging
from medtally.tables import ARRIVAL_ORDER, FactTable


def first_wins(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the earliest record for each key."""
    return _deduplicate_by_key(records, key, F.min)


def get_latest_records(records: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest record for each key."""
    return _deduplicate_by_key(records, key, F.max)


def fact_key_columns(table: FactTable) -> list[str]:
    """Return the columns that identify a fact, once ``with_month_key`` has been applied."""
    return [*table.subject, "period_year", "month_key"]


def report_key_columns(table: FactTable) -> list[str]:
    """Return the subset of ``fact_key_columns`` shared by many facts in a report: the first id and the period."""
    return [table.ids[0], "period_year", "month_key"]


def with_month_key(facts: DataFrame) -> DataFrame:
    """Add ``month_key``, the uppercased month, so that ``JAN`` and ``Jan`` compare equal in keys."""
    return facts.withColumn("month_key", upper("period_month"))


def filter_candidate_matches(
    stored: DataFrame, facts: DataFrame, table: FactTable
) -> DataFrame:
    """Prefilter ``stored`` to rows whose key may match a row in ``facts``, and add ``month_key``.

    A single late report pulls in an entire past period. This keeps other facilities' rows out of the shuffle.
    """
    candidates, _ = fine_sieve(
        with_month_key(stored), with_month_key(facts), report_key_columns(table)
    )
    return candidates


def select_new_facts(
    facts: DataFrame,
    stored: DataFrame,
    table: FactTable,
    nullable_ids: bool = False,
    sift_in: Staging | None = None,
) -> DataFrame:
    """Return the earliest fact for each key that is not in ``stored``.

    A key with a null id never matches another key. If ``nullable_ids`` is set, all such facts are treated as new.

    If most facts are already stored, pass a staging area as ``sift_in``. The few missing keys are then computed
    first, and only the facts that may match them are sorted and shuffled. The result is the same.
    """
    if nullable_ids:
        has_null_id = any_of(map(isnull, table.ids))
        return select_new_facts(
            facts.filter(~has_null_id), stored, table, sift_in=sift_in
        ).unionByName(facts.filter(has_null_id))
    key = fact_key_columns(table)
    keyed_facts = with_month_key(facts)
    candidates = filter_candidate_matches(stored, facts, table)
    if sift_in is None:
        existing_keys = disable_broadcast(candidates.groupBy(key).count())
        return (
            first_wins(keyed_facts, key)
            .join(existing_keys, key, "left_anti")
            .drop("month_key")
        )
    missing_keys = sift_in.save(_find_missing_keys(keyed_facts, candidates, table))
    earliest_facts = first_wins(fine_sieve(keyed_facts, missing_keys, key)[0], key)
    join_condition = all_of(
        earliest_facts[name].eqNullSafe(missing_keys[name]) for name in key
    )
    return earliest_facts.join(
        disable_broadcast(missing_keys), join_condition, "left_semi"
    ).drop("month_key")


def _find_missing_keys(
    facts: DataFrame, stored: DataFrame, table: FactTable
) -> DataFrame:
    """Return the keys that are in ``facts`` but not in ``stored``.

    Drug or regimen ids are compared as bitmaps over buckets of 64 ids, so each bucket is shuffled as a single row.
    """
    key = fact_key_columns(table)
    item_column = table.ids[-1]
    group_columns = [name for name in key if name != item_column]
    bucket_expr = f"shiftright({item_column}, 6) AS stretch"
    bit_expr = f"shiftleft(1L, int({item_column} & 63))"
    reported_bits = facts.selectExpr(
        *group_columns, bucket_expr, f"{bit_expr} AS reported", "0L AS taken"
    )
    stored_bits = stored.filter(all_of(map(isnotnull, key))).selectExpr(
        *group_columns, bucket_expr, "0L", bit_expr
    )
    missing_mask = expr("bit_or(reported) & ~bit_or(taken)").alias("vacant")
    bitmaps = (
        reported_bits.union(stored_bits)
        .groupBy(*group_columns, "stretch")
        .agg(missing_mask)
        .filter("vacant <> 0")
    )
    bit_positions = bitmaps.selectExpr(
        "*", "explode(filter(sequence(0, 63), n -> bit_get(vacant, n) = 1)) AS place"
    )
    return bit_positions.selectExpr(
        *group_columns, f"shiftleft(stretch, 6) | place AS {item_column}"
    )


def _deduplicate_by_key(
    records: DataFrame, key: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    """Keep one record per key. Uses an aggregate, not a window, so hot keys are reduced map-side before the shuffle."""
    payload_columns = [
        name for name in records.columns if name not in (*key, *ARRIVAL_ORDER)
    ]
    selected_record = agg_func(struct(*ARRIVAL_ORDER, *payload_columns)).alias("winner")
    return records.groupBy(*key).agg(selected_record).select(*key, "winner.*")
