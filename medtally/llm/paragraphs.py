"""Split texts into paragraphs and encode them as sparse word n-gram features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from medtally.llm.arrays import (
    offsets_to_segment_ids,
    to_byte_buffer,
    run_offsets,
    to_string_array,
    split_words,
)

WRAPPED_LINE_BYTES = 100

_LINE_STRIP_CHARS = " \t\r#*/>-"

# Lowercases ASCII letters, maps non-alphanumeric ASCII bytes to spaces and leaves all other bytes unchanged.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class Paragraphs(NamedTuple):
    """A batch of paragraphs: their ``contents``, source ``text`` index and 1-based starting ``line``."""

    contents: pa.Array
    text: np.ndarray
    line: np.ndarray


class SparseBinaryMatrix(NamedTuple):
    """A binary matrix in CSR format. The nonzero columns of row r are ``columns[offsets[r] : offsets[r + 1]]``."""

    columns: np.ndarray
    offsets: np.ndarray

    def row(self, index: int) -> np.ndarray:
        return self.columns[self.offsets[index] : self.offsets[index + 1]]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix."""
        rows = offsets_to_segment_ids(self.offsets)
        num_rows = len(self.offsets) - 1
        return np.column_stack(
            [
                np.bincount(rows, column.take(self.columns), num_rows)
                for column in weights.T
            ]
        )


def split_paragraphs(texts: pa.Array) -> Paragraphs:
    """Split texts at line breaks, except after a short line that ends mid-sentence, which is treated as wrapped."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.values
    text_offsets = lines_per_text.offsets.to_numpy()
    trimmed = pc.ascii_trim(lines, _LINE_STRIP_CHARS)
    lengths = pc.binary_length(trimmed).to_numpy()
    ends_paragraph = (lengths == 0) | (lengths > WRAPPED_LINE_BYTES)
    for terminator in ".!?":
        ends_paragraph |= pc.ends_with(trimmed, terminator).to_numpy(
            zero_copy_only=False
        )
    ends_paragraph[text_offsets[1:] - 1] = True

    lengths_with_newline = pc.binary_length(lines).to_numpy().astype(np.int64) + 1
    lengths_with_newline[text_offsets[1:] - 1] -= 1
    contents = to_string_array(
        to_byte_buffer(texts)[0],
        np.append(0, lengths_with_newline.cumsum()[ends_paragraph]),
    )
    start_lines = np.flatnonzero(np.roll(ends_paragraph, 1))
    text_ids = offsets_to_segment_ids(text_offsets)[start_lines]
    return Paragraphs(contents, text_ids, start_lines - text_offsets[text_ids] + 1)


@dataclass(frozen=True)
class Vocabulary:
    """The unigrams and bigrams used as features. ASCII case and punctuation are ignored."""

    words: pa.Array
    pairs: np.ndarray

    @classmethod
    def of(cls, sentences: Sequence[str]) -> Vocabulary:
        words, text_ids = _split_normalized_words(pa.array(sentences))
        encoded = words.dictionary_encode()
        bigrams, _ = _encode_bigrams(
            encoded.indices.to_numpy().astype(np.int64),
            text_ids,
            len(encoded.dictionary),
        )
        return cls(encoded.dictionary, np.unique(bigrams))

    def __len__(self) -> int:
        return len(self.words) + len(self.pairs)

    def features(self, paragraphs: pa.Array) -> SparseBinaryMatrix:
        """Encode paragraphs as binary presence features, so a notice has the same weight in a long paragraph."""
        words, text_ids = _split_normalized_words(paragraphs)
        word_ids = (
            pc.index_in(words, self.words).fill_null(-1).to_numpy().astype(np.int64)
        )
        bigrams, bigram_text_ids = _encode_bigrams(word_ids, text_ids, len(self.words))
        bigram_ids = np.searchsorted(self.pairs, bigrams)
        is_known_word = word_ids >= 0
        is_known_bigram = self.pairs.take(bigram_ids, mode="clip") == bigrams
        rows = np.concatenate(
            [text_ids[is_known_word], bigram_text_ids[is_known_bigram]]
        )
        flat_indices = np.sort(
            rows * len(self)
            + np.concatenate(
                [word_ids[is_known_word], len(self.words) + bigram_ids[is_known_bigram]]
            )
        )
        flat_indices = flat_indices[run_offsets(flat_indices)[:-1]]
        return SparseBinaryMatrix(
            flat_indices % len(self),
            np.searchsorted(flat_indices, np.arange(len(paragraphs) + 1) * len(self)),
        )


def _split_normalized_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    return split_words(
        to_string_array(
            np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
            offsets,
        )
    )


def _encode_bigrams(
    word_ids: np.ndarray, text_ids: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer code and text index of each pair of adjacent in-vocabulary words within a text."""
    starts = np.flatnonzero(
        (word_ids[:-1] >= 0) & (word_ids[1:] >= 0) & (text_ids[:-1] == text_ids[1:])
    )
    return word_ids[starts] * vocab_size + word_ids[starts + 1], text_ids[starts]
