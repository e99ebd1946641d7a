"""A synthetic store and report, small enough to verify test results by hand."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from medtally import layouts
from medtally.sources.store import Store
from medtally.tables import FACILITY, FACT_TABLES, SHEET_ROWS
from tests.support.building import input_columns, sheet_rows, write_tables
from tests.support.comparing import values

ALFA = "Alfa (ALF) 300mg Tabs"
BRAVA = "Brava 100mg Tabs"

TABLES = {
    "county": [(1, "Alpha"), (2, "Beta"), (3, "Twin"), (4, "TWIN")],
    "subcounty": [(11, 1), (10, 1), (20, 2)],
    "facility": [(1, "old clinic", "F001", 10)],
    "regimen": [(1, "AF1A"), (2, "AF2B")],
    "drug_generic": [(1, "Alfa", "ALF"), (2, "Brava", ""), (3, "Carla", None)],
    "drug_formulation": [(1, "Tabs")],
    "drug": [
        (1, "300mg", "60", 1, 1),
        (2, "100mg", "100", 2, 1),
        (3, "20mg", "30", 3, 1),
        (4, "5mg", "10", 99, 1),
    ],
    "drug_totals": [(1, 1, "consumption", 2017, "Jan", 5)],
}

REPORT_NAME = "report-Jan_2017.xlsx"
REPORT = {
    layouts.ORDERING_POINTS.sheet: {
        1: ["Name", "Code", "County"],
        2: ["Renamed Clinic", "f001", "Beta"],
        3: [" St Mary's ", "f002", "ALPHA"],
        4: ["Second Name", "F002", "Beta"],
        5: ["Far Post", "F003", "Nowhere"],
        6: [None, None, "Beta"],
        7: ["Last Row", "F004", "Alpha"],
    },
    layouts.PATIENTS.sheet: {
        5: [None, None, None, None, "AF1A", None, "af2b", "Total"],
        7: [1, None, "F001", None, 10, 99, 0, 109],
        8: [None, None, "Subtotal", None, 10, 99, 0, 109],
        9: [2, None, "F002", None, 3, None, None, 3],
        10: [3, None, "F003", None, 1, None, 1, 2],
    },
    layouts.CONSUMPTION.sheet: {
        7: [
            None,
            None,
            None,
            "Alfa  (ALF) 300mg Tabs",
            "BRAVA 100mg Tabs",
            "Notes",
            "Total",
        ],
        8: [None, None, None, 60, 100, None, "all"],
        9: [1, None, "F001", 7, 8, "late", 15],
        10: [2, None, "F002", 1, 2.5, None, 3.5],
        11: [3, None, "f002", 9, 9, None, 18],
        12: [None, None, "Total", 17, 19.5, None, 36.5],
    },
    layouts.FACILITY_STOCK.sheet: {
        7: [None, None, None, ALFA, "Total"],
        8: [None, None, None, 60],
        9: [1, None, "' F001", 40, 40],
        10: [0, None, "F002", 50, 50],
        11: [2, None, "F999", 6, 6],
        12: [None, None, "Total", 96, 96],
    },
    layouts.CENTRAL_STOCK.sheet: {
        3: [None, None, None, "JAN", None, None, None, "feb"],
        5: [1, BRAVA, 100, 1, 2, 3, 4, 5, 6, 7, 8],
        6: [None, "Total"],
    },
}


def create_small_store(
    spark: SparkSession, folder: Path, **table_overrides: list[tuple]
) -> Store:
    return Store.open(spark, write_tables(folder, **(TABLES | table_overrides)))


def decoded(spark: SparkSession, workbooks: dict[str, dict]) -> DataFrame:
    return spark.createDataFrame(sheet_rows(workbooks), SHEET_ROWS.schema).coalesce(1)


def build_consumption_sheet(*records: tuple[str, object]) -> dict:
    """Build a consumption sheet for the first drug from (facility code, total) pairs."""
    rows = {
        7: [None, None, None, ALFA, "Total"],
        8: [None, None, None, 60],
        9 + len(records): [None, None, "Total"],
    }
    return {
        layouts.CONSUMPTION.sheet: rows
        | {9 + n: [n + 1, None, *record] for n, record in enumerate(records)}
    }


def listing(*records: tuple[str, str, str]) -> dict:
    """Build an ordering points sheet from (name, code, county) tuples."""
    return {
        layouts.ORDERING_POINTS.sheet: {
            n: list(record) for n, record in enumerate([*records, ["End"]], 2)
        }
    }


def contents(store: Store) -> dict[str, list[tuple]]:
    """Return the rows of the facility and fact tables, excluding lineage columns."""
    return {
        table.name: values(store.read(table), *input_columns(table))
        for table in (FACILITY, *FACT_TABLES)
    }


class SimulatedWriteError(Exception):
    pass


def fail_on_write(store: Store, table_name: str, after_writing: bool = False) -> Store:
    """Return a copy of the store that raises either before or just after writing to the given table."""

    class FailingStore(type(store)):
        def _write(self, table, *args):
            if table.name != table_name or after_writing:
                super()._write(table, *args)
            if table.name == table_name:
                raise SimulatedWriteError(table_name)

    failing_store = object.__new__(FailingStore)
    vars(failing_store).update(vars(store))
    return failing_store
