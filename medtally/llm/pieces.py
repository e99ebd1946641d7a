"""SentencePiece encoding backed by a word lookup table, and decoding.

A *word* here is a run of spaces plus the text up to the next space. If none of a model's pieces cross a word
boundary, a text's token ids are the concatenation of its words' ids. Spark collects the repeated words in the
corpus and tokenizes each once. The resulting size-bounded table is sent to all workers, which reassemble the ids
by position and add rare words as they encounter them. This avoids shuffling documents or token ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    floor,
    log2,
)
from sentencepiece import SentencePieceProcessor

from medtally.llm.arrays import (
    to_byte_buffer,
    slice_by_size,
    to_struct_array,
    iter_text_slices,
)
from medtally.llm.chunks import (
    CHUNK_SLICE_BYTES,
    ChunkCache,
    Encoder,
    split_into_chunks,
    encode_chunks,
)
from medtally.llm.frames import (
    Workspace,
    cache_per_worker,
    map_text_batches,
    sanitized_text,
    with_struct_fields,
)

MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_MAX_SHARED_WORD_LENGTH = 48
_DECODE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model. ``by_word`` indicates whether it tokenizes each word independently."""

    proto: bytes
    by_word: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a ``.model`` file. The file only needs to exist on the driver."""
        proto = Path(path).read_bytes()
        return cls(proto, _segments_by_word(SentencePieceProcessor(model_proto=proto)))

    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.proto)

    def chunks(self, texts: pa.Array) -> pa.Array:
        """Split texts into space-prefixed chunks: one per word if ``by_word``, otherwise one per text."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, offsets = to_byte_buffer(prefixed)
        is_word_start = np.zeros(len(data), bool)
        if self.by_word:
            is_word_start[1:] = (
                (data[1:] == ord(" "))
                & (data[:-1] != ord(" "))
                & (data[:-1] != MARKER.encode()[-1])
            )
        return split_into_chunks(data, offsets, is_word_start)

    def encoder(self) -> Encoder:
        """Return a chunk encoder. SentencePiece restores the stripped leading space unless nothing follows it."""
        processor = self.processor()
        space_ids = [processor.piece_to_id(MARKER)] if self.by_word else []
        return lambda chunks: [
            ids or space_ids
            for ids in processor.encode([c[1:] for c in chunks], num_threads=1)
        ]


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    max_shared_words: int = 250_000,
    decode_again: bool = False,
) -> DataFrame:
    """Add an ``ids`` column with the SentencePiece ids of each full text, without BOS or EOS. Empty text has no ids.

    Up to ``max_shared_words`` words are encoded in advance for all workers; with 0, the corpus is scanned only once.
    The ids match SentencePiece's for any value. Models whose pieces cross word boundaries encode whole texts, so
    their ids match too. With ``decode_again``, the same task also adds ``decoded``, as ``decode_pieces`` would.
    """
    word_table = (
        build_word_table(docs, model, max_shared_words) if max_shared_words else None
    )
    get_state = cache_per_worker(
        docs.sparkSession,
        lambda: (ChunkCache(model.encoder(), word_table), model.processor()),
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        cache, processor = get_state()
        ids = cache.ids_of(model.chunks(texts))
        return (
            to_struct_array(ids=ids, decoded=_decode(ids, processor))
            if decode_again
            else to_struct_array(ids=ids)
        )

    return_type = (
        "struct<ids: array<int>, decoded: string>"
        if decode_again
        else "struct<ids: array<int>>"
    )
    return with_struct_fields(
        docs,
        map_text_batches(
            encode_batch, return_type, sanitized_text(), CHUNK_SLICE_BYTES
        ),
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the ``ids`` column into a ``decoded`` column. Null arrays are treated as empty; null ids are skipped."""
    get_processor = cache_per_worker(df.sparkSession, model.processor)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return _decode(ids, get_processor())

    ids = coalesce(array_compact("ids"), array()).cast("array<int>")
    return df.withColumn("decoded", arrow_udf(decode_batch, "string")(ids))


def build_word_table(docs: DataFrame, model: PieceModel, limit: int) -> pa.Table:
    """Build a token id lookup table for up to ``limit`` of the most frequently repeated short words in the corpus."""

    def count_repeated_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_slices(batch.column(0), CHUNK_SLICE_BYTES):
                words, counts = pc.value_counts(model.chunks(texts).values).flatten()
                mask = pc.and_(
                    pc.greater(counts, 1),
                    pc.less_equal(pc.binary_length(words), _MAX_SHARED_WORD_LENGTH),
                )
                yield pa.record_batch(
                    {"chunk": words.cast(pa.string()), "uses": counts}
                ).filter(mask)

    get_encoder = cache_per_worker(docs.sparkSession, model.encoder)
    ids = map_text_batches(
        lambda words: encode_chunks(words, get_encoder()), "array<int>", col("chunk")
    )
    word_counts = docs.select(sanitized_text()).mapInArrow(
        count_repeated_words, "chunk string, uses bigint"
    )
    with Workspace(docs.sparkSession) as workspace:
        words = workspace.save(
            word_counts.groupBy("chunk").agg(
                floor(4 * log2(F.sum("uses"))).alias("level")
            )
        )
        top_words = words.filter(col("level") > _find_frequency_cutoff(words, limit))
        return top_words.select("chunk", ids.alias("ids")).toArrow()


def _find_frequency_cutoff(words: DataFrame, limit: int) -> int:
    """Return the log-frequency level with at most ``limit`` words above it. There are only about 250 levels."""
    for level, count in sorted(words.groupBy("level").count().collect(), reverse=True):
        if (limit := limit - count) < 0:
            return level
    return -1


def _decode(ids: pa.Array, processor: SentencePieceProcessor) -> pa.Array:
    values = ids.values.to_numpy()
    offsets = ids.offsets.to_numpy()
    texts = []
    for batch in slice_by_size(np.diff(offsets), _DECODE_BATCH_SIZE):
        rows = [
            values[start:stop].tolist()
            for start, stop in zip(offsets[:-1][batch], offsets[1:][batch])
        ]
        texts += processor.decode(rows, num_threads=1)
    return pa.array(texts, pa.string())


def _segments_by_word(processor: SentencePieceProcessor) -> bool:
    """Return whether no piece crosses words and normalization only maps spaces to markers and prepends one."""
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    if MARKER not in pieces or any(MARKER in piece.lstrip(MARKER) for piece in pieces):
        return False
    characters = (
        np.r_[1:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    probe = f"  {characters}  "
    return processor.normalize(probe) == MARKER + probe.replace(" ", MARKER)
