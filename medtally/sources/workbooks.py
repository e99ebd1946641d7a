"""Decode workbook files into sheet rows on the executors."""

from __future__ import annotations

import hashlib
import sys
from collections import deque
from collections.abc import Callable, Collection, Iterable, Iterator
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode, sha2
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from medtally.sources import xlsx
from medtally.sources.files import resolve_arrow_path, read_file
from medtally.tables import DECODED_ROWS

# Pickle the decoder by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_CELLS_IN_MEMORY = 500_000

# A cell uses ten times as much memory in Python as in Arrow, so decoded rows are flushed in small batches.
CELLS_PER_BATCH = 20_000

# The Python worker holds several copies of each input batch, and Spark's default batch limit is 64 MB.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3_800_000


def decode_workbooks(
    files_df: DataFrame,
    sheets: Collection[str],
    saved_results: bool = False,
    cells_in_memory: int = MAX_CELLS_IN_MEMORY,
    folder: str | None = None,
) -> DataFrame:
    """Decode inbox files into ``DECODED_ROWS``. Only the named sheets are parsed.

    A file that is empty, is not a workbook or is corrupt in one of those sheets produces only its
    file-level row, with the error in ``damage``. A task buffers cells from one workbook at a time,
    up to roughly ``cells_in_memory`` regardless of the workbook's size.

    Input batches are limited to a few megabytes regardless of how many files a task has. The limit stays
    in the session config because Spark reads it at execution time. An existing value is not overridden.

    If ``folder`` is given, ``file_bytes`` is not required. The Python worker reads each file as it
    decodes it, and skips files that no longer exist.
    """
    if (conf := files_df.sparkSession.conf).get(_BATCH_LIMIT, None) is None:
        conf.set(_BATCH_LIMIT, _BATCH_BYTES)
    schema = StructType.fromDDL(DECODED_ROWS.schema)
    row_type = pa.struct(to_arrow_schema(schema))
    sheet_names = frozenset(sheets)

    def decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        files = (
            tuple(value.as_py() for value in file)
            for batch in batches
            for file in zip(*batch.columns)
        )
        for name, arrived_at, sha256, delivery, content in (
            files if folder is None else _read_listed_files(folder, files)
        ):
            rows, error = _try_decode_workbook(
                content, sheet_names, saved_results, cells_in_memory
            )
            yield name, None, 0, None, None, [], 0, 0, arrived_at, sha256, delivery, error
            yield from ((name, *row, arrived_at, None, None, None) for row in rows)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = decode_rows(batches)
        get_cells = itemgetter(row_type.get_field_index("cells"))
        while chunk := _take_batch(
            rows, min(cells_in_memory, CELLS_PER_BATCH), get_cells
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    delivery = (
        col("delivery") if "delivery" in files_df.columns else lit(None).cast("string")
    )
    extra_cols = (
        [sha2("file_bytes", 256), delivery, "file_bytes"]
        if folder is None
        else [delivery]
    )
    return files_df.select("file_name", "modified_at", *extra_cols).mapInArrow(
        decode_batches, schema
    )


def workbook_cells(decoded_df: DataFrame) -> DataFrame:
    """Explode decoded rows into one row per cell that contains a value or formula."""
    cells_df = decoded_df.select("*", posexplode("cells").alias("offset", "cell"))
    return cells_df.where(col("cell.text").isNotNull()).select(
        "file_name",
        "sheet_name",
        "row_no",
        (col("offset") + 1).alias("col_no"),
        col("cell.kind").alias("kind"),
        col("cell.text").alias("cell_text"),
        "declared_rows",
        "declared_cols",
    )


def _read_listed_files(folder: str, listing: Iterable[tuple]) -> Iterator[tuple]:
    """Yield each listed file that still exists in ``folder``, with its SHA-256 digest and content."""
    file_system, base_path = resolve_arrow_path(folder)
    for name, arrived_at, delivery in listing:
        if (content := read_file(file_system, f"{base_path}/{name}")) is not None:
            yield name, arrived_at, hashlib.sha256(
                content
            ).hexdigest(), delivery, content


def _try_decode_workbook(
    content: bytes, sheets: Collection[str], saved_results: bool, cells_in_memory: int
) -> tuple[Iterable[xlsx.Row], str | None]:
    """Return a workbook's rows, or no rows and an error message if it cannot be decoded.

    Corruption may come at the very end, so a workbook too large to buffer is read twice: to validate, then to emit rows.
    """
    try:
        workbook = xlsx.Workbook(content, saved_results)
        rows = workbook.rows(sheets)
        buffered_rows = _take_batch(rows, cells_in_memory, attrgetter("cells"))
        has_more = bool(deque(rows, maxlen=1))
        return (workbook.rows(sheets) if has_more else buffered_rows), None
    except MemoryError:
        raise
    except Exception as exc:
        # The content is already in memory, so any zip or XML error indicates a corrupt file, not an I/O failure.
        return (), f"{type(exc).__name__}: {exc}"


def _take_batch(
    rows: Iterator[tuple], cell_budget: int, get_cells: Callable[[tuple], list]
) -> list[tuple]:
    """Consume and return rows until their combined cell count reaches ``cell_budget``."""
    batch = []
    for row in rows:
        batch.append(row)
        cell_budget -= 1 + len(get_cells(row))
        if cell_budget <= 0:
            break
    return batch
