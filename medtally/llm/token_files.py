"""Write a corpus as compact binary files of token ids, and read them back.

Tokens are stored by frequency rank, so the 256 most frequent take one byte each. The output folder contains:

    shards/    token files in the ``varints`` format, each covering one range of document ids
    ranks/     Parquet: the ``token_id`` and ``occurrences`` of each ``rank``
    index/     Parquet: each ``file``, its ``documents`` and ``tokens`` counts, and global token offset (``start``)

The index is written last and lists only files from successful tasks. Each task attempt writes to a unique file
name, so executor loss and speculative execution cannot corrupt the output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from medtally.llm import varints
from medtally.llm.arrays import to_list_array, lengths_to_offsets, iter_text_slices
from medtally.llm.byte_bpe import TextEncoder
from medtally.llm.chunks import CHUNK_SLICE_BYTES
from medtally.llm.frames import Workspace, cache_per_worker, sanitized_text
from medtally.sources import folders
from medtally.sources.files import resolve_arrow_path

_NULL_ID_SENTINEL = np.iinfo(np.int64).min
_SHARD_SCHEMA = "shard bigint, file string, documents bigint, tokens bigint"


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids to a new ``folder``, ordered by ``doc_id``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver. An empty text produces only the end id. Every
    row is written: null ids sort first, and rows with the same id are ordered by text. If ``shards`` is omitted,
    Spark chooses the number of partitions as for any shuffle.
    """
    spark = docs.sparkSession
    if folders.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    folder = folders.qualify_path(spark, folder)
    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    texts = (
        texts.repartitionByRange(shards, "doc_id")
        if shards
        else texts.repartitionByRange("doc_id")
    )
    with Workspace(spark) as workspace:
        # Ranks are known only after the whole corpus is tokenized, so stage the ids to avoid tokenizing twice.
        staging_folder = folders.qualify_path(spark, workspace.new_path())
        sorted_texts = texts.sortWithinPartitions("doc_id", "text")
        staged_files = workspace.save(
            _write_staging_files(
                sorted_texts,
                staging_folder,
                Path(tokenizer_path).read_text("utf-8"),
                end_id,
            )
        )
        ranks = _rank_tokens(staged_files)
        spark.createDataFrame(ranks).coalesce(1).write.parquet(f"{folder}/ranks")
        shard_files = _write_shards(
            staged_files.drop("counts"),
            staging_folder,
            f"{folder}/shards",
            ranks["token_id"].to_numpy(),
        )
        index = shard_files.toArrow().sort_by("shard")
    index = index.append_column(
        "start", [lengths_to_offsets(index["tokens"].to_numpy())[:-1]]
    )
    spark.createDataFrame(index).coalesce(1).write.parquet(f"{folder}/index")


def read_tokens(spark: SparkSession, folder: str, as_bytes: bool = False) -> DataFrame:
    """Read one row per document, with ``doc_id``, global token offset (``start``), ``n_tokens`` and ``ids``.

    ``ids`` holds the original token ids as an array, or as little-endian uint32 bytes if ``as_bytes`` is set.
    """
    shard_folder = folders.qualify_path(spark, f"{folder}/shards")
    token_ids = (
        spark.read.parquet(f"{folder}/ranks")
        .toArrow()
        .sort_by("rank")["token_id"]
        .to_numpy()
        .astype("<i4")
    )

    def to_record_batch(block: varints.Block, start: int) -> pa.RecordBatch:
        offsets = lengths_to_offsets(block.lengths)
        ids = token_ids.take(block.values)
        buffers = [
            None,
            pa.py_buffer((4 * offsets).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        columns = {
            "doc_id": pa.array(block.doc_ids, mask=block.doc_ids == _NULL_ID_SENTINEL),
            "start": start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": (
                pa.Array.from_buffers(pa.binary(), len(block.lengths), buffers)
                if as_bytes
                else to_list_array(ids, offsets)
            ),
        }
        return pa.record_batch(columns)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_arrow_path(shard_folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            start = shard["start"]
            with file_system.open_input_stream(f"{base_path}/{shard['file']}") as file:
                for block in varints.read_blocks(file, shard["documents"]):
                    yield to_record_batch(block, start)
                    start += len(block.values)

    output_schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if as_bytes else 'array<int>'}"
    return _repartition_by_shard(spark.read.parquet(f"{folder}/index")).mapInArrow(
        read_partition, output_schema
    )


def _write_staging_files(
    texts: DataFrame, folder: str, tokenizer_json: str, end_id: int
) -> DataFrame:
    """Tokenize each partition into a compressed Arrow file. Returns one row per file, with per-token ``counts``."""
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    id_dtype = np.min_scalar_type(vocab_size - 1)
    schema = pa.schema(
        [("doc_id", pa.int64()), ("ids", pa.list_(pa.from_numpy_dtype(id_dtype)))]
    )
    get_encoder = cache_per_worker(
        texts.sparkSession, lambda: TextEncoder(tokenizer_json)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].fill_null(_NULL_ID_SENTINEL)
            for text_slice in iter_text_slices(batch["text"], CHUNK_SLICE_BYTES):
                ids = get_encoder().ids_of(text_slice)
                offsets = ids.offsets.to_numpy()
                terminated_ids = np.insert(
                    ids.values.to_numpy().astype(id_dtype), offsets[1:], end_id
                )
                yield pa.record_batch(
                    [
                        doc_ids[: len(text_slice)],
                        to_list_array(
                            terminated_ids, offsets + np.arange(len(offsets))
                        ),
                    ],
                    schema,
                )
                doc_ids = doc_ids[len(text_slice) :]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_arrow_path(folder)
        file_system.create_dir(base_path)
        file_name = uuid.uuid4().hex
        doc_count = 0
        counts = np.zeros(vocab_size, np.int64)
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with file_system.open_output_stream(f"{base_path}/{file_name}") as file:
            with pa.ipc.new_stream(file, schema, options=options) as writer:
                for block in encode_batches(batches):
                    writer.write_batch(block)
                    doc_count += len(block)
                    counts += np.bincount(
                        block["ids"].values.to_numpy(), minlength=vocab_size
                    )
        if doc_count:
            shard = {
                "shard": TaskContext.get().partitionId(),
                "file": file_name,
                "documents": doc_count,
            }
            yield pa.RecordBatch.from_pylist(
                [{**shard, "tokens": counts.sum(), "counts": counts}]
            )

    return texts.mapInArrow(write_partition, f"{_SHARD_SCHEMA}, counts array<bigint>")


def _rank_tokens(staged_files: DataFrame) -> pa.Table:
    """Rank observed token ids by descending frequency, then by id. The result is bounded by the vocabulary size."""

    def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (row.values.to_numpy() for batch in batches for row in batch["counts"]),
            np.zeros(1, np.int64),
        )
        yield pa.record_batch(
            {"token_id": np.arange(len(counts), dtype=np.int32), "count": counts}
        ).filter(counts > 0)

    counts = staged_files.select("counts").mapInArrow(
        sum_counts, "token_id int, count bigint"
    )
    ranks = (
        counts.groupBy("token_id").agg(F.sum("count").alias("occurrences")).toArrow()
    )
    ranks = ranks.sort_by([("occurrences", "descending"), ("token_id", "ascending")])
    return ranks.add_column(0, "rank", [np.arange(len(ranks), dtype=np.int32)])


def _write_shards(
    staged_files: DataFrame,
    staging_folder: str,
    shard_folder: str,
    ranked_ids: np.ndarray,
) -> DataFrame:
    """Convert each staging file to a token file. Returns the input rows with the new file names."""
    rank_by_id = np.zeros(ranked_ids.max(initial=0) + 1, np.uint32)
    rank_by_id[ranked_ids] = np.arange(len(ranked_ids))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_base), (target_fs, target_base) = resolve_arrow_path(
            staging_folder
        ), resolve_arrow_path(shard_folder)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            file_name = f"{shard['shard']:06d}-{uuid.uuid4().hex}.svb"
            target_fs.create_dir(target_base)
            with (
                source_fs.open_input_stream(
                    f"{source_base}/{shard['file']}"
                ) as staged_file,
                target_fs.open_output_stream(
                    f"{target_base}/{file_name}"
                ) as shard_file,
            ):
                shard_file.write(varints.MAGIC)
                for doc_ids, ids in (
                    block.columns for block in pa.ipc.open_stream(staged_file)
                ):
                    ranks = rank_by_id.take(ids.values.to_numpy())
                    varints.write_block(
                        shard_file,
                        varints.Block(doc_ids.to_numpy(), np.diff(ids.offsets), ranks),
                    )
            yield pa.RecordBatch.from_pylist([{**shard, "file": file_name}])

    return _repartition_by_shard(staged_files).mapInArrow(
        write_partition, _SHARD_SCHEMA
    )


def _repartition_by_shard(shards: DataFrame) -> DataFrame:
    """Spread shards across tasks. File metadata rows are so small that Spark would otherwise use a single task."""
    return shards.repartitionByRange(max(shards.count(), 1), "shard")
