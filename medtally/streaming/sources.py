"""Custom streaming sources for changes that Spark's file source cannot detect.

The file source skips empty and hidden files, never reprocesses a path, and cannot wait for a write to commit.
"""

from __future__ import annotations

import hashlib
import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from medtally.sources.files import resolve_arrow_path
from medtally.sources.inbox import LISTING_SCHEMA, list_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FolderListingSource(DataSource):
    """Emits the full listing of ``folder`` as one batch whenever a file is added, removed or replaced."""

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ListingReader(self.options["folder"])


class CommitSource(DataSource):
    """Emits a row with the previously seen version whenever a table has new commits in any of its ``folders``."""

    def schema(self) -> str:
        return "written_after int"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _CommitReader(json.loads(self.options["folders"]))


class _ListingReader(DataSourceStreamReader):
    def __init__(self, folder: str) -> None:
        self._folder = folder

    def initialOffset(self) -> dict:
        return {"listing": ""}

    def latestOffset(self) -> dict:
        digest = hashlib.sha256()
        for batch in list_folder(self._folder):
            digest.update(
                json.dumps(batch.select(["file_name", "delivery"]).to_pydict()).encode()
            )
        return {"listing": digest.hexdigest()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(self._folder)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return list_folder(partition.value)


class _CommitReader(DataSourceStreamReader):
    def __init__(self, folders: list[str]) -> None:
        self._folders = folders

    def initialOffset(self) -> dict:
        return {"version": 0}

    def latestOffset(self) -> dict:
        return {"version": max(map(_last_committed_version, self._folders))}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition([(start["version"],)] if start != end else [])]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return iter(partition.value)


def _last_committed_version(table_folder: str) -> int:
    file_system, path = resolve_arrow_path(table_folder)
    children = file_system.get_file_info(FileSelector(path, allow_not_found=True))
    name_parts = (child.base_name.partition("=") for child in children)
    versions = (int(value) for key, _, value in name_parts if key == "version")
    for version in sorted(versions, reverse=True):
        mode_dirs = file_system.get_file_info(FileSelector(f"{path}/version={version}"))
        if any(
            file_system.get_file_info(f"{mode_dir.path}/_SUCCESS").is_file
            for mode_dir in mode_dirs
        ):
            return version
    return 0
