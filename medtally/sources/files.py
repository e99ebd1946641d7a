"""Read and write individually named files from executors.

Spark's writers generate their own file names, and its readers skip some files. These helpers use Arrow
file systems instead, which support local and mounted directories, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import sys
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_NAME_BYTES = 255
_CHUNK_BYTES = 1 << 20


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop-style URI."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + location.lstrip("/")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def storable_name(name: str) -> str:
    """Return ``name`` if it is a valid file name, otherwise a sanitized name with a hash suffix for uniqueness."""
    encoded = name.encode()
    if (
        len(encoded) <= MAX_NAME_BYTES
        and name not in ("", ".", "..")
        and not {"/", "\0"} & set(name)
    ):
        return name
    return f"{quote(name, safe=' ')[:200]}~{hashlib.sha256(encoded).hexdigest()[:32]}"


def write_files(pieces: DataFrame, root: str) -> None:
    """Write rows of ``folder``, ``name`` and binary ``content`` as files under ``root``.

    Rows for the same file must be contiguous within a partition and are streamed to it in order.
    Each file is written to a temporary path and renamed when complete. Existing files are skipped,
    so task and job retries are idempotent.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base = resolve_arrow_path(root)
        ensure_dir = functools.cache(file_system.create_dir)
        chunks = itertools.chain.from_iterable(map(_iter_file_chunks, batches))
        for (folder, name), file_chunks in itertools.groupby(
            chunks, lambda chunk: chunk[:2]
        ):
            path = f"{base}/{folder}/{storable_name(name)}"
            temp_path = f"{base}/.{uuid.uuid4().hex}.part"
            if not file_system.get_file_info(path).is_file:
                ensure_dir(f"{base}/{folder}")
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as file:
                    for *_, content in file_chunks:
                        file.write(content)
                file_system.move(temp_path, path)
        yield from ()

    pieces.select("folder", "name", "content").mapInArrow(
        write_partition, "written boolean"
    ).count()


def read_file(file_system: FileSystem, path: str) -> bytes | None:
    """Return a file's bytes, or None if it does not exist."""
    try:
        return b"".join(_chunks(file_system, path))
    except FileNotFoundError:
        return None


def file_content(root: str, name: Column) -> Column:
    """Return a column with the bytes of file ``name`` under ``root``, or null if it does not exist."""

    def read_contents(names: pa.Array) -> pa.Array:
        file_system, base = resolve_arrow_path(root)
        return pa.array(
            [read_file(file_system, f"{base}/{name}") for name in names.to_pylist()],
            pa.binary(),
        )

    return arrow_udf(read_contents, "binary").asNondeterministic()(name)


def file_summary(root: str, folder: Column, name: Column) -> Column:
    """Return the ``size_bytes``, ``sha256`` and ``lines`` of a file written by ``write_files``, or null if missing."""

    def summarize_files(folders: pa.Array, names: pa.Array) -> pa.Array:
        file_system, base = resolve_arrow_path(root)
        paths = (
            f"{base}/{f}/{storable_name(n)}"
            for f, n in zip(folders.to_pylist(), names.to_pylist())
        )
        fields = [
            ("size_bytes", pa.int64()),
            ("sha256", pa.string()),
            ("lines", pa.int64()),
        ]
        return pa.array(
            [_summarize_file(file_system, path) for path in paths], pa.struct(fields)
        )

    summary_udf = arrow_udf(
        summarize_files, "struct<size_bytes: bigint, sha256: string, lines: bigint>"
    )
    return summary_udf.asNondeterministic()(folder, name)


def _iter_file_chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, str, pa.Buffer]]:
    """Yield the folder, name and concatenated content of each group of consecutive rows for the same file."""
    ends = sorted(
        {
            end
            for name in ("folder", "name")
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
    )
    grouped_content = pa.ListArray.from_arrays([0, *ends], batch["content"])
    contents = pc.binary_join(grouped_content, pa.scalar(b"", batch["content"].type))
    for end, content in zip(ends, contents):
        yield batch["folder"][end - 1].as_py(), batch["name"][
            end - 1
        ].as_py(), content.as_buffer()


def _summarize_file(file_system: FileSystem, path: str) -> tuple[int, str, int] | None:
    if not file_system.get_file_info(path).is_file:
        return None
    size_bytes = 0
    digest = hashlib.sha256()
    line_count = 0
    for chunk in _chunks(file_system, path):
        size_bytes = size_bytes + len(chunk)
        line_count = line_count + chunk.count(b"\n")
        digest.update(chunk)
    return size_bytes, digest.hexdigest(), line_count


def _chunks(file_system: FileSystem, path: str) -> Iterator[bytes]:
    with file_system.open_input_stream(path, compression=None) as file:
        yield from iter(lambda: file.read(_CHUNK_BYTES), b"")
