"""Command-line interface. Run ``python -m medtally``, or ``spark-submit medtally/__main__.py`` on a cluster."""

from __future__ import annotations

import argparse
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from medtally.layouts import STANDARD_LAYOUTS, Layout, sheet_names
from medtally.plans.checks import LoadOptions
from medtally.plans.ingest import drain_inbox
from medtally.plans.journal import latest_entries, present_states
from medtally.plans.publishing import export_consumption, publish_drug_series
from medtally.plans.repairs import (
    compact_store,
    drop_ambiguous_entries,
    merge_facilities,
)
from medtally.plans.summaries import refresh_summary
from medtally.plans.withdrawals import withdraw_files
from medtally.queries.catalogue import all_queries
from medtally.session import build_session
from medtally.sources.database import Database, DatabaseStore
from medtally.sources.inbox import open_inbox
from medtally.sources.staging import Staging
from medtally.sources.store import Store
from medtally.sources.workbooks import decode_workbooks
from medtally.streaming.feeds import TriggerOptions
from medtally.streaming.workbooks import start_ingestion
from medtally.tables import DECODED_ROWS

_LOAD_FLAGS = {
    "blank_as_zero": "count a blank measure cell as 0",
    "keep_unresolved": "store records with unknown keys, with null ids",
    "saved_results": "read formulas as their saved results",
    "replace_stored": "let the reports' figures replace stored ones",
}
_MAINTENANCE_JOBS = {
    "merge-facilities": merge_facilities,
    "drop-ambiguous": drop_ambiguous_entries,
    "refresh-summary": refresh_summary,
    "publish-series": publish_drug_series,
    "compact": compact_store,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    load_parser = argparse.ArgumentParser(add_help=False)
    load_parser.add_argument(
        "inbox", help="a folder of workbooks, or a .parquet table of them"
    )
    load_parser.add_argument("store", help="the store's folder")
    load_parser.add_argument(
        "--outbox", help="a folder in which to file workbooks and error logs"
    )
    load_parser.add_argument(
        "--settings",
        type=Path,
        help="a TOML file with [[layout]] and [database] tables",
    )
    for flag, help_text in _LOAD_FLAGS.items():
        load_parser.add_argument(
            "--" + flag.replace("_", "-"), action="store_true", help=help_text
        )

    parser = argparse.ArgumentParser(
        prog="medtally", description="Load and analyse medicine-supply reports."
    )
    commands = parser.add_subparsers(required=True)

    ingest = commands.add_parser(
        "ingest", parents=[load_parser], help="Load the pending workbooks."
    )
    ingest.add_argument(
        "--retry-failed",
        action="store_true",
        help="also load the workbooks that failed before",
    )
    ingest.set_defaults(run=_ingest)

    watch = commands.add_parser(
        "watch",
        parents=[load_parser],
        help="Load workbooks in order of arrival, as a stream.",
    )
    watch.add_argument(
        "--interval", help="such as '5 minutes'; without it, stop after catching up"
    )
    watch.add_argument("--max-files", type=int, help="the most files in one batch")
    watch.set_defaults(run=_watch)

    status = commands.add_parser(
        "status", help="Show each loaded file's present status, and where it is filed."
    )
    status.add_argument("store", help="the store's folder")
    status.set_defaults(
        run=lambda arguments: _print_file_statuses(
            present_states(_open_store(arguments))
        )
    )

    withdraw = commands.add_parser(
        "withdraw",
        parents=[load_parser],
        help="Take the facts of some workbooks back out.",
    )
    withdraw.add_argument(
        "names",
        nargs="+",
        help="the files to withdraw; the inbox's other loaded files fill in",
    )
    withdraw.set_defaults(run=_withdraw)

    for name, job in _MAINTENANCE_JOBS.items():
        maintenance = commands.add_parser(name, help=_get_doc_summary(job))
        maintenance.add_argument("store", help="the store's folder")
        maintenance.set_defaults(
            run=lambda arguments, job=job: job(_open_store(arguments))
        )

    export = commands.add_parser("export", help=_get_doc_summary(export_consumption))
    export.add_argument("store", help="the store's folder")
    export.add_argument("folder", help="a new folder for the CSV files")
    export.set_defaults(
        run=lambda arguments: export_consumption(
            _open_store(arguments), arguments.folder
        )
    )

    query = commands.add_parser(
        "query", help="Run a query on a store, which it leaves unchanged."
    )
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("store", help="the store's folder")
    query.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, show the first rows",
    )
    query.set_defaults(run=_run_query)

    commands.add_parser("list", help="List the queries.").set_defaults(
        run=_list_queries
    )
    return parser


def _ingest(arguments: argparse.Namespace) -> None:
    store, options = _get_store_and_options(arguments)
    entries = drain_inbox(
        arguments.inbox, store, options, arguments.outbox, arguments.retry_failed
    )
    _print_file_statuses(present_states(store).join(entries, "file_name", "left_semi"))
    sums = (
        F.sum(outcome).alias(outcome) for outcome in ("inserted", "skipped", "rejected")
    )
    entries.groupBy("run_no", "status").agg(count("*").alias("files"), *sums).orderBy(
        "status"
    ).show()


def _watch(arguments: argparse.Namespace) -> None:
    trigger = TriggerOptions(arguments.interval, arguments.max_files)
    start_ingestion(
        arguments.inbox, *_get_store_and_options(arguments), trigger, arguments.outbox
    ).awaitTermination()


def _withdraw(arguments: argparse.Namespace) -> None:
    store, options = _get_store_and_options(arguments)
    inbox = open_inbox(store.spark, arguments.inbox)
    rows = DECODED_ROWS.empty(store.spark)
    file_names = store.spark.createDataFrame(
        [(name,) for name in arguments.names], "file_name string"
    )
    with Staging(store.spark) as staging:
        loaded = inbox.listing.join(
            latest_entries(store), ["file_name", "delivery"], "left_semi"
        )
        if (files := inbox.fetch(staging.save(loaded))) is not None:
            rows = staging.save(
                decode_workbooks(
                    files, sheet_names(options.layouts), options.saved_results
                )
            )
        removed = withdraw_files(file_names, rows, store, options)
    removed.groupBy("file_name").agg(
        count("*").alias("removed"), count("new_file").alias("replaced")
    ).show()


def _print_file_statuses(states: DataFrame) -> None:
    for row in states.orderBy("file_name").toLocalIterator():
        print(
            *filter(
                None, (f"{row.status:9}", row.file_name, row.file_error, row.filed_in)
            ),
            sep="  ",
        )


def _run_query(arguments: argparse.Namespace) -> None:
    result = all_queries()[arguments.name](build_session(), arguments.store)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:30} {_get_doc_summary(query)}")


def _get_doc_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0]


def _open_store(arguments: argparse.Namespace) -> Store:
    return Store.open(build_session(), arguments.store)


def _get_store_and_options(arguments: argparse.Namespace) -> tuple[Store, LoadOptions]:
    settings = (
        tomllib.loads(arguments.settings.read_text(encoding="utf-8"))
        if arguments.settings
        else {}
    )
    layouts = [
        Layout(**entry) for entry in settings.get("layout", ())
    ] or STANDARD_LAYOUTS
    options = LoadOptions(
        layouts, **{flag: getattr(arguments, flag) for flag in _LOAD_FLAGS}
    )
    if "database" in settings:
        return (
            DatabaseStore(
                build_session(), Database(**settings["database"]), arguments.store
            ),
            options,
        )
    return _open_store(arguments), options
