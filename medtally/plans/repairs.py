"""Store maintenance: deduplicate dimension entries and compact fragmented tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, rtrim, when

from medtally.operators.dedupe import fact_key_columns, with_month_key
from medtally.operators.joins import disable_broadcast, skew_safe_join, union_all
from medtally.operators.lookups import DIMENSIONS, FACILITIES, Dimension
from medtally.plans.checks import read_entries
from medtally.plans.concurrency import run_concurrently
from medtally.sources.staging import Staging, materialize
from medtally.sources.store import Store, collect_partition_values
from medtally.tables import (
    DRUG_TOTALS,
    FACILITY,
    FACT_TABLES,
    MANIFEST,
    PATIENT_TOTALS,
    REJECTS,
    FactTable,
    Table,
)

FACILITY_MERGES = Table(
    "facility_merges",
    dict.fromkeys(
        ("facility_id", "survivor_id", "moved_rows", "dropped_rows", "moved_total"),
        "bigint",
    ),
)


def dropped_facts_table(table: FactTable) -> Table:
    """Define the archive table for facts dropped from ``table`` as duplicates during a facility merge."""
    return Table(f"{table.name}_dropped", table.columns)


def find_duplicate_key_entries(entries: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the entries with duplicate keys, each with the lowest id for its key as ``survivor_id``."""
    keyed_entries = dimension.keyed(entries).select(dimension.id, *dimension.keys)
    key_counts = keyed_entries.groupBy(dimension.keys).agg(
        F.min(dimension.id).alias("survivor_id"), count("*").alias("holders")
    )
    return skew_safe_join(
        keyed_entries, key_counts.filter("holders > 1"), dimension.keys
    ).select(dimension.id, "survivor_id")


def drop_ambiguous_entries(store: Store) -> None:
    """Deduplicate every dimension by key, keeping the lowest id. Fact tables are not modified."""

    def deduplicate_dimension(dimension: Dimension) -> None:
        duplicates = find_duplicate_key_entries(
            read_entries(store, dimension), dimension
        )
        to_drop = duplicates.filter(col(dimension.id) != col("survivor_id"))
        store.replace(
            dimension.table,
            store.read(dimension.table).join(to_drop, dimension.id, "left_anti"),
        )

    run_concurrently(
        store.spark,
        *(
            partial(deduplicate_dimension, dimension)
            for dimension in DIMENSIONS.values()
        ),
    )


def merge_facilities(store: Store) -> DataFrame:
    """Merge facilities that share a code into the lowest id, and return a report row per removed facility.

    Their facts are reassigned to the survivor, unless a lower id in the group already has a fact for the same
    item and period, in which case they are archived. The report is written first and the facility table last,
    so an interrupted merge can be completed by rerunning it.
    """
    spark = store.spark
    facilities = store.read(FACILITY)
    tables = (PATIENT_TOTALS, DRUG_TOTALS)
    members = materialize(
        find_duplicate_key_entries(
            facilities.filter(rtrim("mflcode") != ""), FACILITIES
        )
    )
    removed = members.filter(col("facility_id") != col("survivor_id"))
    with Staging(spark) as staging:
        find_orphan_jobs = (
            partial(_orphaned_facts, store.read(table), table, members, staging)
            for table in tables
        )
        orphaned = run_concurrently(spark, *find_orphan_jobs)
        new_report_rows = _build_merge_report(removed, orphaned).join(
            store.read(FACILITY_MERGES), "facility_id", "left_anti"
        )
        store.append(FACILITY_MERGES, new_report_rows)
        run_concurrently(
            spark,
            *(
                partial(_reassign_facts, store, *pair, removed)
                for pair in zip(tables, orphaned)
            ),
        )
    store.replace(FACILITY, facilities.join(removed, "facility_id", "left_anti"))
    return store.read(FACILITY_MERGES).join(removed, "facility_id", "left_semi")


def compact_store(store: Store) -> None:
    """Compact each table that loads append to into a single write, without changing its data."""
    run_concurrently(
        store.spark,
        *(
            partial(store.compact, table)
            for table in (FACILITY, *FACT_TABLES, REJECTS, MANIFEST)
        ),
    )


def _orphaned_facts(
    facts: DataFrame, table: FactTable, members: DataFrame, staging: Staging
) -> DataFrame:
    """Return the facts of the facilities being removed, flagging post-merge duplicates with ``is_dropped``."""
    merged_keys = [
        "survivor_id" if name == "facility_id" else name
        for name in fact_key_columns(table)
    ]
    member_facts = staging.save(
        with_month_key(skew_safe_join(facts, members, ["facility_id"]))
    )
    min_id_per_key = disable_broadcast(
        member_facts.groupBy(merged_keys).agg(F.min("facility_id").alias("holder_id"))
    )
    orphaned = member_facts.filter(col("facility_id") != col("survivor_id"))
    # Null join keys never match, so a fact with a null id is never dropped.
    is_dropped = coalesce(col("holder_id") < col("facility_id"), lit(False))
    return staging.save(
        skew_safe_join(orphaned, min_id_per_key, merged_keys, "left").withColumn(
            "is_dropped", is_dropped
        )
    )


def _build_merge_report(removed: DataFrame, orphaned: list[DataFrame]) -> DataFrame:
    is_moved = ~col("is_dropped")
    return (
        union_all([removed, *orphaned])
        .groupBy("facility_id", "survivor_id")
        .agg(
            count_if(is_moved).alias("moved_rows"),
            count_if("is_dropped").alias("dropped_rows"),
            F.sum(when(is_moved, col("total")).otherwise(0)).alias("moved_total"),
        )
    )


def _reassign_facts(
    store: Store, table: FactTable, orphaned: DataFrame, removed: DataFrame
) -> None:
    """Archive the dropped facts and reassign the rest to their survivors, overwriting only affected partitions."""
    archive_table = dropped_facts_table(table)
    store.append(
        archive_table,
        archive_table.conform(orphaned.filter("is_dropped")).exceptAll(
            store.read(archive_table)
        ),
    )
    existing_facts = store.read(table, collect_partition_values(orphaned, table))
    unaffected_facts = skew_safe_join(
        existing_facts, removed, ["facility_id"], "left_anti"
    )
    reassigned_facts = orphaned.filter(~col("is_dropped")).withColumn(
        "facility_id", col("survivor_id")
    )
    store.replace_partitions(
        table,
        table.conform(unaffected_facts).unionByName(table.conform(reassigned_facts)),
    )
