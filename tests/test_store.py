"""Test the Parquet store and staging in the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from medtally.sources.files import storable_name
from medtally.sources.staging import Staging, get_checkpoint_dir
from medtally.sources.store import Store, collect_partition_values
from medtally.tables import COUNTY, MANIFEST, PATIENT_TOTALS
from tests.support.comparing import values
from tests.support.small_store import create_small_store

COLUMNS = ("period_year", "period_month", "total")
INITIAL_ROWS = [(2022, "Jan", 1), (2022, "FEB", 2), (2022, "", 3)]


def facts(spark, *rows):
    return spark.createDataFrame(
        rows, "period_year int, period_month string, total int"
    )


def read_patient_totals(store, partitions=None):
    return values(store.read(PATIENT_TOTALS, partitions), *COLUMNS)


def read_file_contents(folder: Path) -> dict:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@pytest.fixture
def store(spark, tmp_path):
    return create_small_store(
        spark, tmp_path, patient_totals=[(1, 1, *row) for row in INITIAL_ROWS]
    )


def test_appended_rows_round_trip_with_valid_and_malformed_periods(spark, store):
    new_rows = [(2022, "jan", 4), (2022, "07", 5), (22, "a/b", 6), (2022, "", 7)]
    store.append(PATIENT_TOTALS, facts(spark, *new_rows))
    assert read_patient_totals(store) == sorted(INITIAL_ROWS + new_rows)
    assert read_patient_totals(store, [202201]) == [(2022, "Jan", 1), (2022, "jan", 4)]
    assert read_patient_totals(store, []) == []
    assert collect_partition_values(store.added(PATIENT_TOTALS), PATIENT_TOTALS) == [
        0,
        202200,
        202201,
    ]


def test_replace_partitions_preserves_other_partitions_and_later_appends(spark, store):
    store.append(PATIENT_TOTALS, facts(spark, (2022, "Jan", 4), (2022, "Mar", 5)))
    assert store.only_appended(PATIENT_TOTALS, after=0)
    store.replace_partitions(PATIENT_TOTALS, facts(spark, (2022, "JAN", 6)))
    store.append(PATIENT_TOTALS, facts(spark, (2022, "Jan", 7)))
    assert sorted(total for *_, total in read_patient_totals(store)) == [2, 3, 5, 6, 7]
    assert not store.only_appended(PATIENT_TOTALS, after=1)


def test_replacing_table_from_itself_leaves_existing_files_unchanged(store, tmp_path):
    snapshot_df = store.read(PATIENT_TOTALS)
    for min_total in (2, 3):
        files_before = read_file_contents(tmp_path)
        store.replace(
            PATIENT_TOTALS, store.read(PATIENT_TOTALS).filter(col("total") >= min_total)
        )
        assert files_before.items() <= read_file_contents(tmp_path).items()
    assert read_patient_totals(store) == [(2022, "", 3)]
    assert snapshot_df.count() == 3


def test_failed_write_is_not_visible_to_readers(spark, store):
    with pytest.raises(PySparkException):
        store.replace(
            PATIENT_TOTALS,
            facts(spark, (2022, "Jan", 9)).withColumn("total", raise_error("lost")),
        )
    assert (read_patient_totals(store), store.version(PATIENT_TOTALS)) == (
        sorted(INITIAL_ROWS),
        0,
    )
    store.append(PATIENT_TOTALS, facts(spark, (2023, "Jan", 9)))
    assert len(read_patient_totals(store)) == 4


def test_store_copy_includes_all_data_and_does_not_modify_original(
    spark, store, tmp_path
):
    store.append(PATIENT_TOTALS, facts(spark, (2023, "Jan", 4)))
    files_before = read_file_contents(tmp_path)
    store_copy = Store.copy_of(spark, store.folder)
    store_copy.replace_partitions(PATIENT_TOTALS, facts(spark, (2022, "Jan", 5)))
    assert sorted(total for *_, total in read_patient_totals(store_copy)) == [
        2,
        3,
        4,
        5,
    ]
    assert values(store_copy.added(PATIENT_TOTALS), "total") == [(5,)]
    assert read_file_contents(tmp_path) == files_before


def test_only_tables_created_by_loads_may_be_missing(spark, tmp_path):
    store = Store.open(spark, str(tmp_path))
    assert (
        store.read(MANIFEST).count()
        == store.read(PATIENT_TOTALS, [202201]).count()
        == 0
    )
    with pytest.raises(FileNotFoundError, match="county"):
        store.read(COUNTY)
    with pytest.raises(FileNotFoundError):
        Store.copy_of(spark, str(tmp_path / "mistyped"))


def test_staging_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    other_staged_df = Staging(spark).save(spark.range(3))
    with Staging(spark) as staging:
        staged_path = Path(urlparse(staging.save(spark.range(3)).inputFiles()[0]).path)
        assert staged_path.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
    assert not staged_path.exists()
    assert other_staged_df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_local_session_sets_default_checkpoint_dir_once():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        get_checkpoint_dir(session) == get_checkpoint_dir(session) == checkpoint_dirs[1]
    )


def test_only_invalid_file_names_are_escaped():
    valid_names = ["~$a révisé (1).xlsx", "100%: *?.xlsx", "_x", "n" * 255]
    assert list(map(storable_name, valid_names)) == valid_names
    invalid_names = ["../up.xlsx", "..", "", "nul\0", "é" * 200, "é" * 201]
    escaped_names = set(map(storable_name, invalid_names))
    assert len(escaped_names) == len(invalid_names)
    assert all(storable_name(name) == name for name in escaped_names)
