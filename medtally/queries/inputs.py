"""Readers for the report input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medtally.operators.joins import ensure_min_parallelism
from medtally.sources.store import read_table
from medtally.tables import INBOX_FILES, SHEET_ROWS


def read_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sheet rows of previously decoded workbooks."""
    return read_table(spark, data_dir, SHEET_ROWS)


def inbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw workbook files with enough partitions to decode them on all cores."""
    return ensure_min_parallelism(read_table(spark, data_dir, INBOX_FILES), "file_name")
