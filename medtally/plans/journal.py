"""A store's load history: the manifest, the reject log and row-level lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    isnotnull,
    lit,
    max_by,
    min_by,
    row_number,
)

from medtally.operators.joins import skew_safe_join, union_all
from medtally.sources.store import Store
from medtally.tables import (
    DRUG_TOTALS,
    FACILITY,
    FILE_STATES,
    MANIFEST,
    NATIONAL_STOCK,
    PATIENT_TOTALS,
    REJECTS,
    WITHDRAWN_FILES,
)

WITHDRAWN = "withdrawn"


def log_rejects(
    store: Store, rejects: DataFrame, attempt_id: str | None = None
) -> None:
    """Append to the rejects table. Rejects found outside a load have a null ``attempt_id``."""
    audit_columns = {"attempt_id": lit(attempt_id), "logged_at": current_timestamp()}
    store.append(REJECTS, rejects.withColumns(audit_columns))


def get_last_run_no(store: Store) -> int:
    """Return the number of the last finished run, or 0 if there is none."""
    return (
        store.version(MANIFEST)
        and store.read(MANIFEST).agg(F.max("run_no")).first()[0]
        or 0
    )


def latest_entries(store: Store) -> DataFrame:
    """Return the latest manifest entry for each file."""
    manifest = store.read(MANIFEST)
    latest_runs = manifest.groupBy("file_name").agg(F.max("run_no").alias("run_no"))
    return manifest.join(latest_runs, ["file_name", "run_no"], "left_semi")


def read_numbered_manifest(store: Store) -> DataFrame:
    """Read all manifest entries, adding a ``delivery_no`` that numbers each file's loads from 1."""
    delivery_no = row_number().over(Window.partitionBy("file_name").orderBy("run_no"))
    return store.read(MANIFEST).withColumn("delivery_no", delivery_no)


def summarize_file_history(store: Store) -> DataFrame:
    """Return each file's number of ``attempts``, total rows ``inserted``, and first and latest status."""
    return (
        store.read(MANIFEST)
        .groupBy("file_name")
        .agg(
            F.max("run_no").alias("run_no"),
            count("*").alias("attempts"),
            F.sum("inserted").alias("inserted"),
            min_by("status", "run_no").alias("first_status"),
            *(max_by(name, "run_no").alias(name) for name in ("status", "file_error")),
        )
    )


def present_states(store: Store) -> DataFrame:
    """Return ``summarize_file_history`` with withdrawn files marked and each file's ``filed_in`` folder, if any."""
    join_keys = ["file_name", "run_no"]
    routed = store.read(FILE_STATES).select(*join_keys, "filed_in")
    withdrawn = store.read(WITHDRAWN_FILES).withColumn("since", lit(WITHDRAWN))
    states = (
        summarize_file_history(store)
        .join(routed, join_keys, "left")
        .join(withdrawn, join_keys, "left")
    )
    return states.withColumn("status", coalesce("since", "status")).drop("since")


def current_rejects(store: Store) -> DataFrame:
    """Return the rejects from each file's latest finished run, excluding those from interrupted attempts."""
    join_keys = ["attempt_id", "file_name"]
    return skew_safe_join(
        store.read(REJECTS),
        latest_entries(store).select(join_keys),
        join_keys,
        "left_semi",
    )


def summarize_inserts_by_file(store: Store) -> DataFrame:
    """Count the inserted rows by record type, and sum their totals, for each source file."""
    inserted_rows = union_all(
        [
            store.added(FACILITY).selectExpr(
                "file_name", "'facility' AS sort", "0 AS total"
            ),
            store.added(PATIENT_TOTALS).selectExpr(
                "file_name", "'patient' AS sort", "total"
            ),
            store.added(DRUG_TOTALS).selectExpr("file_name", "ledger AS sort", "total"),
            store.added(NATIONAL_STOCK).selectExpr(
                "file_name", "'national' AS sort", "0 AS total"
            ),
        ]
    )
    record_types = ("facility", "patient", "consumption", "stock", "national")
    counts = (
        count_if(col("sort") == record_type).alias(f"{record_type}_rows")
        for record_type in record_types
    )
    rows_from_files = inserted_rows.filter(isnotnull("file_name"))
    return rows_from_files.groupBy("file_name").agg(
        *counts, F.sum("total").alias("inserted_total")
    )
