"""Helpers for comparing results as multisets of rows, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from medtally.queries.statements import build_sql


def to_row_dicts(result) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def values(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, (result.select(*columns) if columns else result).collect()),
        key=_row_sort_key,
    )


def assert_same_rows(actual, expected) -> None:
    actual, expected = to_row_dicts(actual), to_row_dicts(expected)
    assert len(actual) == len(expected)
    if not expected:
        return
    assert list(actual[0]) == list(expected[0])
    sorted_results = (
        sorted((tuple(row.values()) for row in rows), key=_row_sort_key)
        for rows in (actual, expected)
    )
    mismatches = [
        pair for pair in zip(*sorted_results) if not all(map(_is_close, *pair))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"


def run_sql(data_dir: str, query_name: str) -> list[dict]:
    """Run the named SQL query in DuckDB against the Parquet tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        cursor = connection.execute(build_sql(query_name))
        columns = [column[0] for column in cursor.description]
        return [dict(zip(columns, row)) for row in cursor.fetchall()]


def _row_sort_key(row: tuple) -> list:
    return [
        (0, 0) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected and type(actual) is type(expected)
