"""The block format of token files: integers of one to four bytes, with their lengths in separate control bytes.

This is the layout of Lemire et al., "Stream VByte" (2018). Each control byte holds the byte length minus one of
four integers, lowest bits first. A file is ``MAGIC`` followed by blocks, all in little-endian order:

    3 x int64     document count, control byte count and data byte count
    int64[]       document ids
    uint32[]      token count per document
    uint8[]       control bytes
    uint8[]       data bytes; unused slots of the last control byte are zero-padded
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np

MAGIC = b"SVBTOK01"

# For each control byte, which of the 16 bytes of its four integers are stored.
_LENGTH_CODES = (np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3
_STORED_BYTE_MASKS = (np.arange(4) <= _LENGTH_CODES[:, :, None]).reshape(256, 16)


class Block(NamedTuple):
    """Consecutive documents, with their values concatenated into one array."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    values: np.ndarray


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit integers as control bytes and data bytes."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24)).reshape(
        -1, 4
    )
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return control, padded.view(np.uint8).take(_stored_byte_indices(control))


def decode_varints(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` integers from the output of ``encode_varints``."""
    decoded_bytes = np.zeros(16 * len(control), np.uint8)
    decoded_bytes[_stored_byte_indices(control)] = data
    return decoded_bytes.view("<u4")[:count]


def write_block(file: BinaryIO, block: Block) -> None:
    """Append a block to a file."""
    control, data = encode_varints(block.values)
    header = np.array([len(block.doc_ids), len(control), len(data)], "<i8")
    file.write(
        b"".join(
            [
                header,
                block.doc_ids.astype("<i8"),
                block.lengths.astype("<u4"),
                control,
                data,
            ]
        )
    )


def read_blocks(file: BinaryIO, doc_count: int) -> Iterator[Block]:
    """Yield the blocks of a file with ``doc_count`` documents. Raises ``ValueError`` if the file is truncated."""
    if file.read(len(MAGIC)) != MAGIC:
        raise ValueError("This is not a token file.")
    while doc_count > 0:
        block_doc_count, control_size, data_size = _read_array(file, "<i8", 3).tolist()
        doc_ids = _read_array(file, "<i8", block_doc_count)
        lengths = _read_array(file, "<u4", block_doc_count)
        control = _read_array(file, "u1", control_size)
        data = _read_array(file, "u1", data_size)
        yield Block(doc_ids, lengths, decode_varints(control, data, int(lengths.sum())))
        doc_count -= block_doc_count


def _stored_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))


def _read_array(file: BinaryIO, dtype: str, count: int) -> np.ndarray:
    size = np.dtype(dtype).itemsize * count
    if len(data := file.read(size)) < size:
        raise ValueError("The token file is cut short.")
    return np.frombuffer(data, dtype)
