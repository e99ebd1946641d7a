"""Word n-gram shingling, MinHash signatures and exact Jaccard similarity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from medtally.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    mix64,
    iter_text_slices,
    split_words,
)

NUM_PERMUTATIONS = 128

_MINHASH_BATCH_SIZE = 1 << 15
_COLUMN_BATCH_SIZE = 4096


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all lowercased ``width``-word shingles, and each text's offsets into them.

    A text with fewer than ``width`` words produces a single shingle, or none if it has no words.
    """
    hash_batches, counts = [], []
    for batch in iter_text_slices(texts):
        words, row_ids = split_words(pc.utf8_lower(batch))
        encoded = words.cast(pa.large_binary()).dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        word_counts = np.bincount(row_ids, minlength=len(batch))
        # Zero-pad after each text so that short texts still fill one shingle.
        padded = np.zeros(len(words) + len(batch) * width, np.uint64)
        padded[np.arange(len(words)) + row_ids * width] = vocab_hashes[
            encoded.indices.to_numpy()
        ]
        hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            hashes = mix64(hashes + padded[shift : shift + len(hashes)])
        counts.append(np.maximum(word_counts - width + 1, word_counts > 0))
        hash_batches.append(
            hashes[
                concat_ranges(lengths_to_offsets(word_counts + width)[:-1], counts[-1])
            ]
        )
    return np.concatenate(hash_batches), lengths_to_offsets(np.concatenate(counts))


def compute_minhash_signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature of length ``NUM_PERMUTATIONS`` for each set.

    Two signatures match at each position with probability equal to the Jaccard similarity of their sets.
    """
    multipliers = (
        np.random.default_rng(0).integers(
            1 << 32, size=NUM_PERMUTATIONS, dtype=np.uint32
        )
        | 1
    )
    signatures = np.full(
        (NUM_PERMUTATIONS, len(offsets) - 1), np.iinfo(np.uint32).max, np.uint32
    )
    set_ids = offsets_to_segment_ids(offsets)
    for batch_start in range(0, len(hashes), _MINHASH_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _MINHASH_BATCH_SIZE)
        tokens = ((hashes[batch] * GOLDEN_RATIO_64) >> np.uint64(32)).astype(np.uint32)
        starts = run_offsets(set_ids[batch])[:-1]
        batch_set_ids = set_ids[batch][starts]
        min_hashes = [
            np.minimum.reduceat(tokens * multiplier, starts)
            for multiplier in multipliers
        ]
        signatures[:, batch_set_ids] = np.minimum(
            signatures[:, batch_set_ids], min_hashes
        )
    return np.ascontiguousarray(signatures.T)


def deduplicate_shingles(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    sorted_hashes = (
        np.sort(hashes[start:stop]) for start, stop in zip(offsets[:-1], offsets[1:])
    )
    return [text_hashes[run_offsets(text_hashes)[:-1]] for text_hashes in sorted_hashes]


def compute_pairwise_jaccard(
    hashes: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray | None = None,
    unshared_counts: np.ndarray | int = 0,
) -> np.ndarray:
    """Compute pairwise Jaccard similarities by multiplying the sets' incidence matrix by its transpose.

    If their true ``sizes`` are provided, the sets may be passed as symmetric differences from a common reference set.
    Elements that occur in only one of those differences may be omitted and counted in ``unshared_counts`` instead.
    """
    num_sets = len(offsets) - 1
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    set_ids = offsets_to_segment_ids(offsets)[order]
    distinct_indices = run_offsets(hashes, set_ids)[:-1]
    hashes = hashes[distinct_indices]
    set_ids = set_ids[distinct_indices]
    input_sizes = np.bincount(set_ids, minlength=num_sets) + unshared_counts

    doc_freqs = np.diff(run_offsets(hashes))
    set_ids = set_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    starts = lengths_to_offsets(doc_freqs[doc_freqs > 1])
    intersections = np.zeros((num_sets, num_sets))
    for batch_start in range(0, len(starts) - 1, _COLUMN_BATCH_SIZE):
        col_offsets = starts[batch_start : batch_start + _COLUMN_BATCH_SIZE + 1]
        incidence = np.zeros((num_sets, len(col_offsets) - 1), np.float32)
        incidence[
            set_ids[col_offsets[0] : col_offsets[-1]],
            offsets_to_segment_ids(col_offsets),
        ] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, input_sizes)

    sizes = input_sizes if sizes is None else sizes
    size_sums = sizes[:, None] + sizes
    sym_diff_sizes = input_sizes[:, None] + input_sizes - 2 * intersections
    return (size_sums - sym_diff_sizes) / np.maximum(size_sums + sym_diff_sizes, 1)
