"""Upsert corrected measures into a fact table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from medtally.operators.upserts import apply_changes, detect_fact_changes
from medtally.sources.store import Store, collect_partition_values
from medtally.tables import FactTable, Table


def change_log_table(table: FactTable) -> Table:
    """Define the change log for ``table``, which holds each upserted fact and its previous measures."""
    old_measure_columns = {f"old_{measure}": "int" for measure in table.measures}
    return Table(
        f"{table.name}_changes",
        {**table.columns, "action": "string", **old_measure_columns},
    )


def merge_facts(
    store: Store, table: FactTable, facts: DataFrame, periods: Collection[int]
) -> DataFrame:
    """Upsert the last record per key from ``facts``; ``periods`` are the partitions they belong to.

    Only partitions with changes are overwritten, in a single write. Returns the changes.
    """
    change_log = change_log_table(table)
    previous_version = store.version(change_log)
    store.append(
        change_log, detect_fact_changes(facts, store.read(table, periods), table)
    )
    changes = store.added(change_log, after=previous_version)
    existing_facts = store.read(table, collect_partition_values(changes, table))
    store.replace_partitions(table, apply_changes(existing_facts, changes, table))
    return changes


def read_logged_changes(store: Store, table: FactTable, run_no: int) -> DataFrame:
    """Read the changes logged by all attempts of a run. Each attempt logs a key at most once."""
    return store.read(change_log_table(table)).filter(col("run_no") == run_no)


def read_run_changes(store: Store, table: FactTable, run_no: int) -> DataFrame:
    """Read the facts that a run inserted or updated, deduplicating any also logged by an interrupted attempt."""
    change_log = change_log_table(table)
    changes = read_logged_changes(store, table, run_no)
    latest_changes = store.added(
        change_log, after=store.version(change_log) - 1
    ).filter(col("run_no") == run_no)
    return changes if changes.count() == latest_changes.count() else changes.distinct()
