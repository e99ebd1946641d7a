"""Change detection and upserts for fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from medtally.functions.logic import any_of
from medtally.operators.dedupe import (
    fact_key_columns,
    get_latest_records,
    filter_candidate_matches,
    report_key_columns,
    with_month_key,
)
from medtally.operators.joins import (
    fine_sieve,
    disable_broadcast,
    skew_safe_join,
    union_all,
)
from medtally.operators.outcomes import INSERTED
from medtally.tables import PROVENANCE_COLUMNS, FactTable

UPDATED = "updated"


def detect_fact_changes(
    facts: DataFrame, existing_df: DataFrame, table: FactTable
) -> DataFrame:
    """Return the latest fact per key if the key is new or the measures differ from any existing row for it.

    Adds ``action`` and, for each measure, its maximum existing value as ``old_<measure>``.
    """
    key = fact_key_columns(table)
    measures = table.measures
    min_max_aggs = [F.max(name).alias(f"old_{name}") for name in measures]
    min_max_aggs += [F.min(name).alias(f"least_{name}") for name in measures]
    old_values = disable_broadcast(
        filter_candidate_matches(existing_df, facts, table)
        .groupBy(key)
        .agg(*min_max_aggs)
    )
    has_changed = any_of(
        col(f"{prefix}_{name}") != col(name)
        for name in measures
        for prefix in ("old", "least")
    )
    action = when(isnull(f"old_{measures[0]}"), INSERTED).when(has_changed, UPDATED)
    compared_df = (
        get_latest_records(with_month_key(facts), key)
        .join(old_values, key, "left")
        .withColumn("action", action)
    )
    return compared_df.filter(isnotnull("action")).drop(
        *(f"least_{name}" for name in measures)
    )


def apply_changes(
    existing_df: DataFrame, changes: DataFrame, table: FactTable
) -> DataFrame:
    """Return ``existing_df`` with ``changes`` upserted. Rows with duplicate keys are all kept and updated."""
    key = fact_key_columns(table)
    update_cols = (*table.measures, *PROVENANCE_COLUMNS)
    updates = with_month_key(changes.filter(col("action") == UPDATED))
    updates = updates.select(*key, struct(*update_cols).alias("update"))
    merged_cols = {
        name: when(isnull("update"), col(name)).otherwise(col(f"update.{name}"))
        for name in update_cols
    }
    candidate_df, unaffected_df = fine_sieve(
        with_month_key(existing_df), updates, report_key_columns(table)
    )
    updated_df = skew_safe_join(
        candidate_df, disable_broadcast(updates), key, "left"
    ).withColumns(merged_cols)
    return union_all(
        map(
            table.conform,
            (unaffected_df, updated_df, changes.filter(col("action") == INSERTED)),
        )
    )
