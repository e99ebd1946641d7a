"""Encode text with a Hugging Face ``tokenizers`` tokenizer, caching the token ids of each distinct chunk."""

from __future__ import annotations

import json
import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from medtally.llm.arrays import to_list_array, lengths_to_offsets, to_byte_buffer
from medtally.llm.chunks import ChunkCache, split_into_chunks

# Bit flags for byte classes.
_ALPHANUMERIC = 1
_PUNCTUATION = 2
_SPACE = 4
_LINE_BREAK = 8
_STARTS_VISIBLE = 16

# UTF-8 lead bytes of non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_CHUNKS_PER_CALL = 128


class TextEncoder:
    """Produces the same ids as encoding each full text with the library, without special tokens, padding or truncation.

    A byte-level tokenizer pre-tokenises with a fixed regex, and tokens never cross the resulting boundaries. Texts
    are chunked at the boundaries that can be detected from adjacent bytes. Other tokenizers receive unsplit texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._classes = _byte_classes(config)
        self._token_bytes = _token_lengths(config)
        self._table = ChunkCache(
            self._encode_each if self._token_bytes is None else self._encode_together
        )

    def ids_of(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        data, offsets = to_byte_buffer(texts)
        classes = np.frombuffer(data.tobytes().translate(self._classes), np.uint8)

        def match_adjacent(first: int, second: int) -> np.ndarray:
            return np.logical_and(classes[:-1] & first, classes[1:] & second)

        is_last_whitespace = match_adjacent(_SPACE | _LINE_BREAK, _STARTS_VISIBLE)
        is_last_whitespace[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
        is_chunk_start = np.zeros(len(data), bool)
        is_chunk_start[:-1] = is_last_whitespace
        is_chunk_start[1:] |= match_adjacent(
            _LINE_BREAK, _STARTS_VISIBLE
        ) | match_adjacent(_ALPHANUMERIC, _PUNCTUATION)
        return self._table.ids_of(split_into_chunks(data, offsets, is_chunk_start))

    def _encode_each(self, chunks: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                chunks, add_special_tokens=False
            )
        ]

    def _encode_together(self, chunks: list[str]) -> pa.Array:
        """Encode chunks in batches to amortise per-call overhead, then split the ids back into chunks by byte length."""
        batches = [
            chunks[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(chunks), _CHUNKS_PER_CALL)
        ]
        encodings = self._tokenizer.encode_batch_fast(
            batches, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]),
                to_byte_buffer(pa.array(chunks))[1],
            ),
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer leaves input bytes unchanged and splits only on the byte-level regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(set(token["content"]) & set(" \n") for token in added_tokens)
    )


def _token_lengths(config: dict) -> np.ndarray | None:
    """Return the byte length of each token id, or None unless every input byte maps to exactly one token."""
    model = config["model"]
    has_affixes = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    is_plain_bpe = model.get("type") == "BPE" and not has_affixes
    if not (
        _is_plain_byte_level(config)
        and is_plain_bpe
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    ):
        return None
    length_by_id = {token_id: len(token) for token, token_id in model["vocab"].items()}
    length_by_id |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array(
        [length_by_id.get(token_id, 0) for token_id in range(max(length_by_id) + 1)]
    )


def _byte_classes(config: dict) -> bytes:
    """Build the byte class lookup table. Flags are left unset wherever a split could change the token ids."""
    classes = np.zeros(256, np.uint8)
    added_tokens = config["added_tokens"]
    if _is_plain_byte_level(config):
        reserved_bytes = set(
            "".join(token["content"] for token in added_tokens).encode()
        )
        # Added tokens are extracted before the regex runs, so whitespace before one counts as trailing whitespace.
        added_first_bytes = {token["content"].encode()[0] for token in added_tokens}
        classes[list((string.ascii_letters + string.digits).encode())] |= _ALPHANUMERIC
        classes[list(set(string.punctuation.encode()) - reserved_bytes)] |= _PUNCTUATION
        classes[
            list(
                {*range(0x21, 0x7F), *range(0xC2, 0xF5)}
                - set(_WHITESPACE_LEAD_BYTES)
                - added_first_bytes
            )
        ] |= _STARTS_VISIBLE
        classes[ord(" ")], classes[ord("\n")] = _SPACE, _LINE_BREAK
    return classes.tobytes()
