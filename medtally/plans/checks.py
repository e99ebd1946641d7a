"""Read-only validation of reports against a store. This is the first step of every load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from medtally.layouts import STANDARD_LAYOUTS, Layout
from medtally.operators import facilities, outcomes
from medtally.operators.joins import fine_sieve, union_all
from medtally.operators.lookups import (
    DRUGS,
    FACILITIES,
    Dimension,
    get_referenced_dimensions,
    drug_catalog,
    resolve_records,
)
from medtally.operators.reshape import facility_records
from medtally.operators.sheets import distinct_field_names, workbook_outlines
from medtally.sources.staging import Staging
from medtally.sources.store import Store
from medtally.tables import (
    ARRIVAL_ORDER,
    COUNTY,
    DECODED_ROWS,
    DRUG,
    DRUG_FORMULATION,
    DRUG_GENERIC,
    FACILITY,
    POSITION_COLUMNS,
    FactTable,
)


@dataclass(frozen=True)
class LoadOptions:
    """Options that control how reports are parsed and loaded.

    Attributes:
        layouts: The sheets to load and their cell coordinates. Other sheets are ignored.
        blank_as_zero: Treat a blank measure cell as 0 instead of rejecting its record.
        keep_unresolved: Store a record whose dimension lookup fails with a null id instead of rejecting
            it. These facts are never deduplicated, so loading one twice stores it twice.
        saved_results: Read a formula's cached result instead of its text.
        replace_stored: Upsert the reports as corrections: the last valid record per key overwrites any
            stored fact. The manifest then counts both inserts and updates as inserted.
        by_arrival: Process files in arrival order, as if loaded sequentially. Otherwise they are ordered
            by name, and facilities listed in any file are visible to all files.
    """

    layouts: Sequence[Layout] = STANDARD_LAYOUTS
    blank_as_zero: bool = False
    keep_unresolved: bool = False
    saved_results: bool = False
    replace_stored: bool = False
    by_arrival: bool = False

    def __post_init__(self) -> None:
        if not self.layouts:
            raise ValueError("A load needs at least one layout.")
        if self.keep_unresolved and self.replace_stored:
            raise ValueError(
                "A fact with a null id has no key, so it cannot correct anything."
            )

    @property
    def listings(self) -> list[Layout]:
        return [layout for layout in self.layouts if not layout.is_cross_tab]

    @property
    def cross_tabs(self) -> list[Layout]:
        return [layout for layout in self.layouts if layout.is_cross_tab]

    def targets_in(self, table: FactTable) -> list[str]:
        return [layout.target for layout in self.layouts if layout.table is table]


DEFAULT_OPTIONS = LoadOptions()


def read_catalog(store: Store) -> DataFrame:
    return drug_catalog(
        store.read(DRUG), store.read(DRUG_GENERIC), store.read(DRUG_FORMULATION)
    )


def read_entries(store: Store, dimension: Dimension) -> DataFrame:
    """Read a dimension's entries with the labels that reports use to reference them."""
    return read_catalog(store) if dimension is DRUGS else store.read(dimension.table)


def read_index(store: Store, dimension: Dimension, staging: Staging) -> DataFrame:
    """Build a dimension's lookup index.

    The drug catalog is a join, so Spark cannot estimate its size. Staging the index gives it a known
    size, which lets Spark broadcast it if it is small enough.
    """
    index = dimension.index(read_entries(store, dimension))
    return staging.save(index) if dimension is DRUGS else index


def resolve_against_store(
    rows: DataFrame,
    store: Store,
    layouts: Sequence[Layout],
    staging: Staging | None = None,
) -> DataFrame:
    """Resolve cross-tab records against the store's current dimensions, without registering new facilities."""
    staging = staging or Staging(store.spark)
    indexes = {
        dimension.name: read_index(store, dimension, staging)
        for dimension in get_referenced_dimensions(layouts)
    }
    return resolve_records(rows, layouts, indexes)


class ReportCheck:
    """Validate sheet rows to determine which records a load would accept or reject.

    Intermediate tables are written to ``staging`` and removed when the context manager exits.

    If ``files`` is given, only those reports are validated. Rows from other files are prefiltered without a shuffle,
    and the few false positives are dropped because they have no matching outline.
    """

    def __init__(
        self,
        rows: DataFrame,
        store: Store,
        options: LoadOptions = DEFAULT_OPTIONS,
        files: DataFrame | None = None,
    ) -> None:
        if files is not None:
            rows, _ = fine_sieve(rows, files, ["file_name"])
        self.rows = DECODED_ROWS.conform(
            rows if options.by_arrival else rows.drop("arrived_at")
        )
        self.files = files
        self.store = store
        self.options = options
        self.staging = Staging(store.spark)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.staging.close()

    @cached_property
    def outlines(self) -> DataFrame:
        """File and sheet metadata, staged so that later steps scan ``rows`` only for their data."""
        outlines = workbook_outlines(self.rows, self.options.layouts)
        if self.files is not None:
            outlines = outlines.join(self.files, "file_name", "left_semi")
        return self.staging.save(outlines)

    @cached_property
    def listings(self) -> DataFrame:
        """The facility listings with their lookup results."""
        listing_records = facility_records(
            self.rows, self.options.listings, self.outlines
        )
        return self.staging.save(
            facilities.validate_listings(
                listing_records, self._register, self.store.read(COUNTY)
            )
        )

    @cached_property
    def facts(self) -> DataFrame:
        """The resolved cross-tab records. Only rejected records retain their raw text, in ``arguments``."""
        layouts = self.options.cross_tabs
        options = self.options
        indexes = dict(self._item_indexes)
        if FACILITIES in get_referenced_dimensions(layouts):
            indexes[FACILITIES.name] = self._facility_index()
        validation_flags = options.blank_as_zero, options.keep_unresolved
        records = resolve_records(
            self.rows, layouts, indexes, *validation_flags, self.outlines
        )
        stored_columns = distinct_field_names(
            (*layout.table.ids, *layout.table.measures) for layout in layouts
        )
        arguments = outcomes.reject_log_arguments(layouts).alias("arguments")
        output_columns = (
            *ARRIVAL_ORDER,
            "target",
            "period_year",
            "period_month",
            *stored_columns,
            "reason",
        )
        return records.select(*output_columns, arguments)

    @cached_property
    def records(self) -> DataFrame:
        """Every record's source position and target, plus the reason and raw text for rejected records."""
        record_dfs = [self.facts] if self.options.cross_tabs else []
        if self.options.listings:
            listing_outcomes = facilities.with_listing_outcome(self.listings)
            record_dfs.append(
                listing_outcomes.withColumn(
                    "arguments", outcomes.reject_log_arguments(self.options.listings)
                )
            )
        return union_all(
            df.select(*POSITION_COLUMNS, "target", "reason", "arguments")
            for df in record_dfs
        )

    def valid_facts(self, table: FactTable) -> DataFrame:
        """Return the valid records that target ``table``, conformed to its schema without ``run_no``."""
        valid_records = self.facts.filter(
            isnull("reason") & col("target").isin(self.options.targets_in(table))
        )
        return table.conform(valid_records.withColumnRenamed("target", "ledger")).drop(
            "run_no"
        )

    def rejects(self) -> DataFrame:
        """Return the rejected records and files with their log entries."""
        return union_all(
            [
                outcomes.rejected_records(self.records),
                outcomes.rejected_files(self.outlines),
            ]
        )

    def workbooks(self) -> DataFrame:
        """Return each file's status, record and reject counts, and a map of its sheets."""
        file_statuses = outcomes.workbook_status(
            self.outlines, self.options.layouts, self.records
        )
        return file_statuses.select(
            "file_name", "status", "file_error", "record_count", "rejected", "sheets"
        )

    @cached_property
    def _register(self) -> DataFrame:
        """The facilities that were registered before these reports."""
        return self.store.read(FACILITY)

    @cached_property
    def _item_indexes(self) -> dict[str, DataFrame]:
        """The regimen and drug lookup indexes, which loads never modify."""
        item_dimensions = [
            dimension
            for dimension in get_referenced_dimensions(self.options.cross_tabs)
            if dimension is not FACILITIES
        ]
        return {
            dimension.name: read_index(self.store, dimension, self.staging)
            for dimension in item_dimensions
        }

    def _facility_index(self) -> DataFrame:
        if not self.options.listings:
            return read_index(self.store, FACILITIES, self.staging)
        return FACILITIES.index_with_newcomers(
            self._register, self._newcomers(), self.options.by_arrival
        )

    def _newcomers(self) -> DataFrame:
        """Return the new facilities in these reports. They have no ids until a load inserts them."""
        return FACILITY.conform(facilities.select_new_facilities(self.listings))
