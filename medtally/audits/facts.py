"""Integrity checks for stored facts and conflict detection for incoming records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from medtally.functions.logic import any_of
from medtally.functions.periods import MONTHS
from medtally.operators.dedupe import filter_candidate_matches, with_month_key
from medtally.operators.joins import disable_broadcast, skew_safe_join
from medtally.tables import ARRIVAL_ORDER, DRUG_TOTALS, FactTable

_REPORTED_KEY = ("target", "facility_id", "item_id", "period_year", "month_key")


def integrity_audit(
    facts: DataFrame, table: FactTable, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count a fact table's integrity violations per year.

    Covers rows with null or orphaned foreign keys, invalid months or negative measures, as well as
    duplicate and conflicting keys. ``dimensions`` maps each of the table's dimensions to its DataFrame.
    """
    key_stats = (
        with_month_key(facts)
        .groupBy(*table.subject, "period_year", "month_key")
        .agg(
            count("*").alias("copies"),
            count_if(any_of(col(name) < 0 for name in table.measures)).alias(
                "negative"
            ),
            any_of(F.min(name) != F.max(name) for name in table.measures).alias(
                "conflicting"
            ),
        )
    )
    for dimension, id_column in zip(table.dimensions, table.ids):
        dimension_ids = dimensions[dimension].select(
            id_column, lit(True).alias(f"known_{id_column}")
        )
        key_stats = skew_safe_join(key_stats, dimension_ids, [id_column], "left")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    has_null_id = any_of(map(isnull, table.ids))
    is_orphan = any_of(isnotnull(name) & isnull(f"known_{name}") for name in table.ids)
    return key_stats.groupBy(lit(table.name).alias("table_name"), "period_year").agg(
        F.sum("copies").alias("fact_rows"),
        count_rows_where(has_null_id).alias("null_id_rows"),
        count_rows_where(is_orphan).alias("orphan_rows"),
        count_rows_where(~col("month_key").isin(*MONTHS)).alias("bad_month_rows"),
        F.sum("negative").alias("negative_rows"),
        count_if(~has_null_id & (col("copies") > 1)).alias("repeated_keys"),
        count_if(~has_null_id & col("conflicting")).alias("conflicting_keys"),
    )


def reported_totals(resolved: DataFrame) -> DataFrame:
    """Return the valid patient, consumption and stock records, with their regimen or drug id as ``item_id``."""
    item_id = coalesce("regimen_id", "drug_id").alias("item_id")
    valid_records = resolved.filter(isnull("reason"))
    return valid_records.select(
        "target",
        "facility_id",
        item_id,
        "period_year",
        "period_month",
        "total",
        *ARRIVAL_ORDER,
    )


def conflicting_reports(
    reported: DataFrame, patient_totals: DataFrame, drug_totals: DataFrame
) -> DataFrame:
    """Find the keys in ``reported_totals`` for which a load would keep one total and ignore a conflicting one."""
    key_columns = list(_REPORTED_KEY)
    stored = patient_totals.selectExpr(
        "*", "'patient' AS target", "regimen_id AS item_id"
    ).unionByName(
        drug_totals.filter("ledger <> 'patient'").selectExpr(
            "*", "ledger AS target", "drug_id AS item_id"
        ),
        allowMissingColumns=True,
    )
    stored = (
        filter_candidate_matches(stored, reported, DRUG_TOTALS)
        .groupBy(key_columns)
        .agg(F.max("total").alias("stored_total"))
    )
    reported = with_month_key(reported)
    record = struct(*ARRIVAL_ORDER, "total")
    conflicts = (
        reported.groupBy(key_columns)
        .agg(
            F.min(record)["total"].alias("first"),
            F.min("total").alias("least"),
            F.max("total").alias("most"),
        )
        .join(disable_broadcast(stored), key_columns, "left")
        .withColumns(
            {
                "already_stored": isnotnull("stored_total"),
                "kept_total": coalesce("stored_total", "first"),
            }
        )
        .filter("least <> kept_total OR most <> kept_total")
        .select(*key_columns, "already_stored", "kept_total")
    )
    return (
        skew_safe_join(reported, disable_broadcast(conflicts), key_columns)
        .filter(col("total") != col("kept_total"))
        .groupBy(*key_columns[:-1], "period_month", "already_stored", "kept_total")
        .agg(
            count("*").alias("ignored_records"),
            F.max(record)["total"].alias("ignored_total"),
            F.max(record)["file_name"].alias("ignored_file"),
        )
    )
