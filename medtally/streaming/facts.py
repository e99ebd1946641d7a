"""Tables maintained incrementally from a store's drug facts across loads, corrections and repairs.

A duplicate of any fact can arrive at any time, so deduplicating in the stream would need unbounded state. The store
already holds that history, so these streams are stateless and each batch upserts only the changed rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when
from pyspark.sql.streaming import StreamingQuery

from medtally.analytics.figures import SERIES_KEYS, as_date, get_ledger_rows
from medtally.functions.logic import any_of
from medtally.functions.periods import period_of_date
from medtally.operators.joins import disable_broadcast, split_by_bloom_filter, union_all
from medtally.sources.staging import Staging
from medtally.sources.store import Store, collect_partition_values
from medtally.streaming.feeds import (
    AVAILABLE_NOW,
    FactChanges,
    TriggerOptions,
    read_fact_changes,
    start,
    stream_facts,
)
from medtally.tables import BY_MONTH_START, DRUG_TOTALS, Table

MONTHLY_CONSUMPTION = Table(
    "monthly_consumption",
    {
        "drug_id": "bigint",
        "month_start": "date",
        "consumption": "bigint",
        "facilities": "bigint",
    },
    BY_MONTH_START,
    key=("drug_id", "month_start"),
)
CURRENT_STOCK = Table(
    "current_stock",
    {
        "facility_id": "bigint",
        "drug_id": "bigint",
        "month_start": "date",
        "stock": "int",
        "out_of_stock": "boolean",
        "last_stocked": "date",
    },
    key=SERIES_KEYS,
)


def start_monthly_consumption(
    store: Store, trigger: TriggerOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that maintains ``MONTHLY_CONSUMPTION``, re-aggregating only the affected drugs and months."""
    return _start_upsert_stream(store, MONTHLY_CONSUMPTION, _changed_totals, trigger)


def start_current_stock(
    store: Store, trigger: TriggerOptions = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that maintains ``CURRENT_STOCK`` with the latest calendar month per facility and drug.

    New and corrected facts are compared only with the current row of their series. History is re-read only for series
    whose latest month or last stocked month is removed by a correction, or when the whole table is overwritten.
    """
    return _start_upsert_stream(store, CURRENT_STOCK, _changed_stock, trigger)


def _start_upsert_stream(
    store: Store,
    table: Table,
    compute_updates: Callable[[FactChanges, Store, Staging], DataFrame],
    trigger: TriggerOptions,
) -> StreamingQuery:
    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with Staging(store.spark) as staging:
            store.upsert(
                table,
                compute_updates(
                    read_fact_changes(batch_df, store, DRUG_TOTALS, staging),
                    store,
                    staging,
                ),
            )

    return start(
        stream_facts(store, DRUG_TOTALS, trigger),
        table.name,
        store,
        upsert_batch,
        trigger,
    )


def _changed_totals(changes: FactChanges, store: Store, staging: Staging) -> DataFrame:
    key_cols = list(MONTHLY_CONSUMPTION.key)
    candidate_dfs = _dated(changes.arrived, "consumption"), store.read(
        MONTHLY_CONSUMPTION, changes.replaced
    )
    affected_keys_df = staging.save(
        union_all(df.select(key_cols) for df in candidate_dfs).distinct()
    )
    months = collect_partition_values(affected_keys_df, MONTHLY_CONSUMPTION)
    totals_df = (
        split_by_bloom_filter(
            _dated(store.read(DRUG_TOTALS, months), "consumption"),
            affected_keys_df,
            key_cols,
        )[0]
        .groupBy(*key_cols, "facility_id")
        .agg(F.max("total").alias("consumption"))
        .groupBy(key_cols)
        .agg(F.sum("consumption").alias("consumption"), count("*").alias("facilities"))
    )
    return affected_keys_df.join(totals_df, key_cols, "left").subtract(
        store.read(MONTHLY_CONSUMPTION, months)
    )


def _changed_stock(changes: FactChanges, store: Store, staging: Staging) -> DataFrame:
    if changes.replaced:
        return _corrected_stock(changes, store, staging)
    existing_df = store.read(CURRENT_STOCK)
    if changes.replaced is not None:
        incoming_df = staging.save(
            _latest_stock_per_series(_stock_reports(changes.arrived))
        )
        existing_df = disable_broadcast(
            split_by_bloom_filter(existing_df, incoming_df, SERIES_KEYS)[0]
        )
        return _latest_stock_per_series(incoming_df.unionByName(existing_df)).subtract(
            existing_df
        )
    recomputed_df = staging.save(
        _latest_stock_per_series(_stock_reports(store.read(DRUG_TOTALS)))
    )
    deleted_keys_df = existing_df.select(*SERIES_KEYS).join(
        disable_broadcast(recomputed_df), list(SERIES_KEYS), "left_anti"
    )
    return union_all(
        [recomputed_df.subtract(disable_broadcast(existing_df)), deleted_keys_df]
    )


def _corrected_stock(changes: FactChanges, store: Store, staging: Staging) -> DataFrame:
    """Invalidate the overwritten months and merge in their new facts. Re-read history only if a date regresses."""
    key_cols = list(SERIES_KEYS)
    date_cols = ("month_start", "last_stocked")
    existing_df = disable_broadcast(store.read(CURRENT_STOCK))
    valid_dates = {
        date: when(~period_of_date(date).isin(sorted(changes.replaced)), col(date))
        for date in date_cols
    }
    reports_df = union_all(
        [_stock_reports(changes.arrived), existing_df.withColumns(valid_dates)]
    )
    changed_df = staging.save(
        _latest_stock_per_series(reports_df).subtract(existing_df)
    )

    comparison_df = changed_df.join(
        existing_df.select(*key_cols, struct(*date_cols).alias("before")), key_cols
    )
    has_regressed = any_of(
        expr(f"coalesce({date} < before.{date}, before.{date} IS NOT NULL)")
        for date in date_cols
    )
    regressed_keys_df = staging.save(
        comparison_df.filter(has_regressed).select(key_cols)
    )
    if regressed_keys_df.isEmpty():
        return changed_df
    history_df = _latest_stock_per_series(
        split_by_bloom_filter(
            _stock_reports(store.read(DRUG_TOTALS)), regressed_keys_df, key_cols
        )[0]
    )
    recomputed_df = regressed_keys_df.join(
        disable_broadcast(history_df), key_cols, "left"
    )
    return changed_df.join(
        disable_broadcast(regressed_keys_df), key_cols, "left_anti"
    ).unionByName(recomputed_df)


def _dated(drug_totals_df: DataFrame, ledger: str) -> DataFrame:
    return get_ledger_rows(drug_totals_df, ledger).select(
        *SERIES_KEYS, as_date(), "total"
    )


def _stock_reports(drug_totals_df: DataFrame) -> DataFrame:
    last_stocked_expr = "IF(total > 0, month_start, NULL) AS last_stocked"
    return _dated(drug_totals_df, "stock").selectExpr(
        *SERIES_KEYS, "month_start", "total AS stock", last_stocked_expr
    )


def _latest_stock_per_series(reports_df: DataFrame) -> DataFrame:
    """Aggregate stock reports, or previously aggregated rows, into one ``CURRENT_STOCK`` row per series."""
    latest = F.max(struct("month_start", "stock")).alias("latest")
    series_df = reports_df.groupBy(*SERIES_KEYS).agg(
        latest, F.max("last_stocked").alias("last_stocked")
    )
    return series_df.select(
        *SERIES_KEYS,
        "latest.*",
        (col("latest.stock") <= 0).alias("out_of_stock"),
        "last_stocked",
    )
