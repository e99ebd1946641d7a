"""Roll back the facts loaded from faulty workbooks."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from medtally.operators.dedupe import (
    fact_key_columns,
    first_wins,
    filter_candidate_matches,
    with_month_key,
)
from medtally.operators.joins import (
    fine_sieve,
    disable_broadcast,
    skew_safe_join,
    union_all,
)
from medtally.operators.sheets import select_sheets, sheet_target
from medtally.plans.checks import DEFAULT_OPTIONS, LoadOptions, ReportCheck
from medtally.plans.concurrency import run_concurrently
from medtally.plans.journal import current_rejects, latest_entries
from medtally.sources.store import Store, collect_partition_values
from medtally.tables import POSITION_COLUMNS, WITHDRAWN_FILES, FactTable, Table


def withdrawn_facts_table(table: FactTable) -> Table:
    """Define the archive table for facts withdrawn from ``table``, with each replacement's file and first measure."""
    return Table(
        f"{table.name}_withdrawn",
        {**table.columns, "new_file": "string", "new_total": "int"},
    )


def withdraw_files(
    files: DataFrame,
    rows: DataFrame,
    store: Store,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Delete the facts loaded from any ``file_name`` in ``files``, and backfill from records skipped as duplicates.

    ``rows`` are the sheet rows of the loaded workbooks. Each deleted fact is replaced by the first skipped record with
    the same key in a non-withdrawn file, if any. Facilities are kept. Only affected month partitions are overwritten,
    and an interrupted withdrawal can be completed by rerunning it. Returns one row per deleted fact.
    """
    with ReportCheck(
        rows, store, replace(options, layouts=options.cross_tabs)
    ) as check:
        names = check.staging.save(files.select("file_name"))
        loaded_files = latest_entries(store).select(*WITHDRAWN_FILES.columns)
        active_files = loaded_files.subtract(store.read(WITHDRAWN_FILES))
        remaining_files = check.staging.save(
            active_files.join(names, "file_name", "left_anti")
        )
        tables = dict.fromkeys(layout.table for layout in options.cross_tabs)
        candidates = [
            skew_safe_join(check.valid_facts(table), remaining_files, ["file_name"])
            for table in tables
        ]
        run_concurrently(
            store.spark,
            *(
                partial(_withdraw_facts, check, names, *pair)
                for pair in zip(tables, candidates)
            ),
        )
        if not (
            newly_withdrawn := active_files.join(names, "file_name", "left_semi")
        ).isEmpty():
            store.append(WITHDRAWN_FILES, newly_withdrawn)

    archive_dfs = (
        store.read(withdrawn_facts_table(table)).withColumn(
            "old_total", col(table.measures[0])
        )
        for table in tables
    )
    withdrawn_facts = select_sheets(
        union_all(archive_dfs).join(files, "file_name", "left_semi"), options.layouts
    )
    target = sheet_target(options.layouts).alias("target")
    return withdrawn_facts.select(
        "file_name", target, "row_no", "col_no", "old_total", "new_file", "new_total"
    )


def _withdraw_facts(
    check: ReportCheck, names: DataFrame, table: FactTable, candidates: DataFrame
) -> None:
    store = check.store
    key_columns = fact_key_columns(table)
    archive_table = withdrawn_facts_table(table)
    withdrawn_facts = check.staging.save(
        with_month_key(
            store.added(table, after=0).join(names, "file_name", "left_semi")
        )
    )
    if not (periods := collect_partition_values(withdrawn_facts, table)):
        return
    matching_records = skew_safe_join(
        filter_candidate_matches(candidates, withdrawn_facts, table),
        disable_broadcast(withdrawn_facts),
        key_columns,
        "left_semi",
    )
    # Records rejected at load time don't count as skipped, even if they would resolve against the current dimensions.
    skipped_records = matching_records.join(
        disable_broadcast(current_rejects(store)), list(POSITION_COLUMNS), "left_anti"
    )
    replacements = check.staging.save(first_wins(skipped_records, key_columns))

    new_values = replacements.selectExpr(
        *key_columns, "file_name AS new_file", f"{table.measures[0]} AS new_total"
    )
    possible_matches, unmatched = fine_sieve(withdrawn_facts, new_values, key_columns)
    to_archive = archive_table.conform(
        union_all(
            [
                possible_matches.join(
                    disable_broadcast(new_values), key_columns, "left"
                ),
                unmatched,
            ]
        )
    )
    already_archived = store.read(archive_table).join(names, "file_name", "left_semi")
    store.append(
        archive_table,
        (
            to_archive
            if already_archived.isEmpty()
            else to_archive.exceptAll(archive_table.conform(already_archived))
        ),
    )
    unaffected_facts = store.read(table, periods).join(names, "file_name", "left_anti")
    store.replace_partitions(
        table,
        table.conform(unaffected_facts).unionByName(table.conform(replacements)),
        periods,
    )
