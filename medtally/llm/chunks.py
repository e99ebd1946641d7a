"""Tokenise text using a chunk lookup table.

Texts are split into *chunks* at boundaries that no token can cross, so chunks can be encoded independently. Most
chunks are frequently repeated words, so each is tokenised once and its ids are reused for every occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from medtally.llm.arrays import to_list_array, to_string_array, iter_text_slices

# Larger slices contain more duplicates of each chunk, so they need fewer lookups.
CHUNK_SLICE_BYTES = 4 << 20

TABLE_SCHEMA = pa.schema([("chunk", pa.large_string()), ("ids", pa.list_(pa.int32()))])

Encoder = Callable[[list[str]], Iterable[list[int]]]


def split_into_chunks(
    data: np.ndarray, offsets: np.ndarray, is_chunk_start: np.ndarray
) -> pa.Array:
    """Split each text into a list of chunks, starting one at its first byte and at each byte set in ``is_chunk_start``."""
    boundaries = np.append(is_chunk_start, True)
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    return to_list_array(
        to_string_array(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def encode_chunks(chunks: pa.Array, encode: Encoder) -> pa.Array:
    """Return the token ids of each chunk."""
    ids_type = TABLE_SCHEMA.field("ids").type
    encoded_batches = (
        pa.array(encode(batch.to_numpy(zero_copy_only=False).tolist()), ids_type)
        for batch in iter_text_slices(chunks)
    )
    return pa.concat_arrays([pa.array([], ids_type), *encoded_batches])


class ChunkCache:
    """Cache of token ids by chunk, optionally preloaded from ``initial_table``.

    When it exceeds ``most_bytes``, the newest half of the entries is evicted, since those tend to be rare chunks.
    """

    def __init__(
        self,
        encode: Encoder,
        initial_table: pa.Table | None = None,
        most_bytes: int = 48 << 20,
    ) -> None:
        initial_table = (
            TABLE_SCHEMA.empty_table()
            if initial_table is None
            else initial_table.cast(TABLE_SCHEMA)
        )
        self._chunks, self._ids = (
            column.combine_chunks() for column in initial_table.columns
        )
        self._encode = encode
        self._most_bytes = most_bytes

    def ids_of(self, chunked_texts: pa.Array) -> pa.Array:
        """Convert each text's list of chunks to a list of token ids."""
        dict_encoded = chunked_texts.values.dictionary_encode()
        cache_indices = self._rows_of(dict_encoded.dictionary)
        token_ids = self._ids.take(cache_indices).take(dict_encoded.indices)
        while self._chunks.nbytes + self._ids.nbytes > self._most_bytes and len(
            self._chunks
        ):
            half = len(self._chunks) // 2
            self._chunks, self._ids = self._chunks[:half], self._ids[:half]
        return to_list_array(
            token_ids.values,
            token_ids.offsets.to_numpy()[chunked_texts.offsets.to_numpy()],
        )

    def _rows_of(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, encoding and inserting any cache misses."""
        cache_indices = np.full(len(distinct_chunks) + 1, -1)
        cache_indices[
            pc.index_in(self._chunks, distinct_chunks)
            .fill_null(len(distinct_chunks))
            .to_numpy()
        ] = np.arange(len(self._chunks))
        cache_indices = cache_indices[:-1]
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        new_chunks = distinct_chunks.take(misses)
        new_ids = encode_chunks(new_chunks, self._encode)
        self._chunks, self._ids = pa.concat_arrays(
            [self._chunks, new_chunks]
        ), pa.concat_arrays([self._ids, new_ids])
        return cache_indices
