"""Load sheet rows into a store. By default, the first valid record per key is inserted and never updated."""

from __future__ import annotations

import uuid
from functools import cached_property, partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, isnull, lit

from medtally.functions.periods import period_of_fact
from medtally.operators import facilities, outcomes
from medtally.operators.dedupe import select_new_facts
from medtally.operators.joins import disable_broadcast, union_all
from medtally.plans.checks import DEFAULT_OPTIONS, LoadOptions, ReportCheck
from medtally.plans.concurrency import run_concurrently
from medtally.plans.corrections import read_logged_changes, merge_facts
from medtally.plans.journal import get_last_run_no, latest_entries, log_rejects
from medtally.sources.staging import Staging
from medtally.sources.store import Store
from medtally.tables import (
    FACILITY,
    MANIFEST,
    POSITION_COLUMNS,
    SUBCOUNTY,
    FactTable,
    Table,
)


class LoadRun(ReportCheck):
    """A single attempt to load a batch of reports.

    Writes the new facilities, then the new facts and the rejects, and finally the manifest, which commits
    the run. Retries are idempotent, so an interrupted attempt needs no cleanup: the next one reuses the
    ``run_no``, writes only the missing rows and reports the same results as an uninterrupted run.

    A caller that tracks runs itself, such as a scheduler, may pass ``run_no``. It must exceed all previous ones.
    If ``retried`` is given, only those files are loaded, and most of their facts are expected to exist already.
    """

    def __init__(
        self,
        rows: DataFrame,
        store: Store,
        options: LoadOptions = DEFAULT_OPTIONS,
        run_no: int | None = None,
        retried: DataFrame | None = None,
    ) -> None:
        super().__init__(rows, store, options, retried)
        last_run_no = get_last_run_no(store)
        self.run_no = last_run_no + 1 if run_no is None else run_no
        if self.run_no <= last_run_no:
            raise ValueError(f"Run {run_no} cannot follow run {last_run_no}.")
        self.attempt_id = uuid.uuid4().hex
        self._all_changes: dict[Table, DataFrame] = {}

    def execute(self) -> Self:
        """Run all steps in order."""
        run_concurrently(
            self.store.spark, lambda: self.outlines, lambda: self._item_indexes
        )
        if self.options.listings:
            self.register_facilities()
        # Calling rejects() validates and stages the facts before the concurrent writes that share them start.
        rejects = self.rejects()
        write_jobs = [partial(self.store_facts, table) for table in self.periods]
        run_concurrently(
            self.store.spark,
            *write_jobs,
            partial(log_rejects, self.store, rejects, self.attempt_id),
        )
        self.record_manifest()
        return self

    @cached_property
    def facts(self) -> DataFrame:
        """The cross-tab records, validated once and staged because every later step reads them."""
        return self.staging.save(super().facts)

    def register_facilities(self) -> None:
        """Append the listed facilities that are not yet registered."""
        existing_facilities = self.store.read(FACILITY)
        new_facilities = facilities.select_new_facilities(self.listings)
        to_insert = new_facilities.join(
            self.stored(FACILITY).select("mflcode"), "mflcode", "left_anti"
        )
        with_ids = facilities.assign_facility_ids(to_insert, existing_facilities)
        self._append(
            FACILITY,
            facilities.assign_subcounties(with_ids, self.store.read(SUBCOUNTY)),
        )

    def store_facts(self, table: FactTable) -> None:
        """Insert new facts into ``table``, or upsert if ``replace_stored`` is set. Reads only affected partitions."""
        facts = self.valid_facts(table)
        allow_null_ids = self.options.keep_unresolved
        if self.options.replace_stored:
            self._merge(table, facts)
            return
        prefilter_staging = None if self.files is None else self.staging
        new_facts = select_new_facts(
            facts,
            self.store.read(table, self.periods[table]),
            table,
            allow_null_ids,
            prefilter_staging,
        )
        if allow_null_ids:
            # Facts with null ids can't be matched by key, so deduplicate against earlier attempts by source position.
            new_facts = new_facts.join(
                disable_broadcast(self.stored(table)),
                list(POSITION_COLUMNS),
                "left_anti",
            )
        self._append(table, new_facts)

    def record_manifest(self) -> None:
        """Commit the run by writing each file's status and counts to the manifest."""
        file_statuses = outcomes.workbook_status(
            self.outlines, self.options.layouts, self.records, self._all_stored()
        )
        audit_columns = {
            "attempt_id": lit(self.attempt_id),
            "recorded_at": current_timestamp(),
        }
        self._append(MANIFEST, file_statuses.withColumns(audit_columns))

    @cached_property
    def periods(self) -> dict[Table, set[int]]:
        """The partitions of each fact table with valid records in these reports. There are few enough to collect."""
        if not self.options.cross_tabs:
            return {}
        target_periods = (
            self.facts.filter(isnull("reason"))
            .select("target", period_of_fact())
            .distinct()
            .collect()
        )
        return {
            layout.table: {
                period
                for target, period in target_periods
                if target in self.options.targets_in(layout.table)
            }
            for layout in self.options.cross_tabs
        }

    def stored(self, table: Table) -> DataFrame:
        """Return the rows that this run has written to ``table``, across all of its attempts."""
        if table in self._all_changes:
            return table.conform(self._all_changes[table])
        periods = self.periods[table] if isinstance(table, FactTable) else None
        rows = self.store.added(table, periods, after=0).filter(
            col("run_no") == self.run_no
        )
        # A correction updates every stored duplicate of its key, but counts as a single record.
        return (
            rows.dropDuplicates(list(POSITION_COLUMNS))
            if self.options.replace_stored
            else rows
        )

    def record_outcomes(self) -> DataFrame:
        """Classify every record as inserted, skipped or rejected."""
        return outcomes.record_outcomes(self.records, self._all_stored())

    @cached_property
    def _register(self) -> DataFrame:
        earlier_attempt_facilities = self.stored(FACILITY).select("facility_id")
        return self.store.snapshot(FACILITY, self.staging).join(
            earlier_attempt_facilities, "facility_id", "left_anti"
        )

    def _newcomers(self) -> DataFrame:
        return self.stored(FACILITY)

    def _all_stored(self) -> DataFrame:
        return union_all(
            map(
                self.stored,
                dict.fromkeys(layout.table for layout in self.options.layouts),
            )
        )

    def _merge(self, table: FactTable, facts: DataFrame) -> None:
        """Upsert ``facts``. A run's first merge covers all its writes, so reuse the changes to avoid a table scan."""
        self._all_changes.pop(table, None)
        is_first_merge = read_logged_changes(self.store, table, self.run_no).isEmpty()
        changes = merge_facts(
            self.store,
            table,
            facts.withColumn("run_no", lit(self.run_no)),
            self.periods[table],
        )
        if is_first_merge:
            self._all_changes[table] = changes

    def _append(self, table: Table, rows: DataFrame) -> None:
        self.store.append(table, rows.withColumn("run_no", lit(self.run_no)))


def load_reports(
    rows: DataFrame,
    store: Store,
    options: LoadOptions = DEFAULT_OPTIONS,
    run_no: int | None = None,
    retried: DataFrame | None = None,
) -> DataFrame:
    """Load decoded workbooks, optionally limited to the ``retried`` files, and return their manifest entries."""
    previous_version = store.version(MANIFEST)
    with LoadRun(rows, store, options, run_no, retried) as run:
        run.execute()
    return store.added(MANIFEST, after=previous_version)


def retry_failed(
    rows: DataFrame, store: Store, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Reload only the files in ``rows`` that had rejected records, and return their new manifest entries."""
    failed_files = latest_entries(store).filter(col("rejected") > 0).select("file_name")
    with Staging(store.spark) as staging:
        return load_reports(rows, store, options, retried=staging.save(failed_files))
