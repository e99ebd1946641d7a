"""Tests for token files, using round trips and the ``tokenizers`` library's full-text encoding as a reference."""

import io
import itertools
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from medtally.llm import queries, varints
from medtally.llm.byte_bpe import TextEncoder
from medtally.llm.inputs import get_tokenizer_path
from medtally.llm.token_files import read_tokens, write_tokens
from tests.llm.support import conflicting_columns, make_corpus, generate_text

EDGE_CASE_FRAGMENTS = [
    *"ab Z9 \n\n\t\r.,'!<|>-é€\xa0\u2003\u3000\x85\x1c\0😀",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    " the",
]


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path) -> TextEncoder:
    return TextEncoder(Path(path).read_text("utf-8"))


def test_varints_store_lengths_in_control_bytes_and_values_in_data_bytes():
    control, data = varints.encode_varints(
        np.array([1, 256, 65_536, 1 << 24, 255], np.uint32)
    )
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 255, 0, 0, 0]


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300)))
def test_varints_round_trip(values):
    assert (
        varints.decode_varints(
            *varints.encode_varints(np.array(values, np.uint32)), len(values)
        ).tolist()
        == values
    )


def test_rejects_corrupt_files():
    buffer = io.BytesIO()
    varints.write_block(
        buffer, varints.Block(np.array([5]), np.array([3]), np.array([1, 2, 300]))
    )
    # Both files are deliberately corrupt: one lacks the magic bytes and the other is truncated.
    for content in (buffer.getvalue(), varints.MAGIC + buffer.getvalue()[:-1]):
        with pytest.raises(ValueError):
            list(varints.read_blocks(io.BytesIO(content), 1))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoder, library, texts):
    assert encoder.ids_of(pa.array(texts)).to_pylist() == list(map(library, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    texts = ["Hello,  World's\nend.", ""]
    expected = [
        Tokenizer.from_file(tokenizer_path).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert (
        TextEncoder(Path(tokenizer_path).read_text("utf-8"))
        .ids_of(pa.array(texts))
        .to_pylist()
        == expected
    )


def test_edge_case_rows_round_trip_in_order(spark, tmp_path, path, library):
    rows = [
        (None, "no id"),
        (-4, None),
        (0, ""),
        (3, "b"),
        (3, "b"),
        (3, "c"),
        (5, generate_text(700_000, 1)),
        (1 << 60, "é😀"),
    ]
    output_dir = str(tmp_path / "tokens")
    write_tokens(
        make_corpus(spark, rows[::-1], **conflicting_columns("ids", "shard", "start")),
        output_dir,
        path,
        end_id=70_000,
        shards=3,
    )
    expected = [[*library(text), 70_000] for _, text in rows]
    starts = itertools.accumulate(map(len, expected), initial=0)
    assert read_tokens(spark, output_dir).toArrow().sort_by("start").to_pylist() == [
        {"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids": ids}
        for (doc_id, _), start, ids in zip(rows, starts, expected)
    ]

    counts = Counter(itertools.chain(*expected))
    ranks = pq.read_table(f"{output_dir}/ranks").sort_by("rank")
    assert ranks["token_id"].to_pylist() == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    assert (
        sum(file.stat().st_size for file in Path(output_dir, "shards").iterdir())
        < 1.4 * counts.total()
    )
    with pytest.raises(FileExistsError):
        write_tokens(make_corpus(spark, []), output_dir, path, end_id=2)


def test_ignores_orphan_files_from_failed_attempts(spark, tmp_path, path):
    write_tokens(
        make_corpus(spark, ["one", "two"]), str(tmp_path / "tokens"), path, end_id=2
    )
    (tmp_path / "tokens/shards/000000-abandoned.svb").write_bytes(varints.MAGIC)
    assert read_tokens(spark, str(tmp_path / "tokens")).count() == 2


def test_empty_input_returns_no_rows(spark, tmp_path, path):
    write_tokens(make_corpus(spark, []), str(tmp_path / "tokens"), path, end_id=2)
    assert read_tokens(spark, str(tmp_path / "tokens")).collect() == []


def test_query_matches_reference_tokenizer_on_sample(spark, sample_dir, library):
    expected, start = [], 0
    for doc in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*library(doc["text"]), 2], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_files(spark, sample_dir).collect()) == expected
