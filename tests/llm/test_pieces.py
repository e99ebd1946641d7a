"""Tests for lookup-based SentencePiece tokenization, using the library's full-text encoding as the reference."""

import hashlib
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from medtally.llm import queries
from medtally.llm.chunks import ChunkCache
from medtally.llm.inputs import load_piece_model
from medtally.llm.pieces import MARKER, decode_pieces, encode_pieces, build_word_table
from tests.llm.support import (
    collect_by_id,
    conflicting_columns,
    make_corpus,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *f"ab Z9 \n\t.{MARKER}Áé\xa0ﬁ\0😀",
    "  ",
    " " * 17,
    "<s>",
    "<0x0A>",
    " the",
]


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library(model):
    return model.processor()


@pytest.fixture(scope="module")
def forgetful_table(model):
    return ChunkCache(model.encoder(), most_bytes=2000)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    model, library, forgetful_table, texts
):
    assert forgetful_table.ids_of(
        model.chunks(pa.array(texts))
    ).to_pylist() == library.encode(texts)


def test_encodes_each_distinct_word_once(model):
    encoded_chunks, encode = [], model.encoder()
    cache = ChunkCache(lambda chunks: encoded_chunks.extend(chunks) or encode(chunks))
    for texts in (["to be or not to be", "to  be"], ["not to be so"]):
        cache.ids_of(model.chunks(pa.array(texts)))
    assert encoded_chunks == [" to", " be", " or", " not", "  be", " so"]


def test_does_not_split_text_when_pieces_can_span_words(model, library):
    cross_word_model = replace(model, by_word=False)
    texts = ["a b  c", "", " "]
    chunks = cross_word_model.chunks(pa.array(texts))
    assert chunks.to_pylist() == [[" a b  c"], [], ["  "]]
    assert ChunkCache(cross_word_model.encoder()).ids_of(
        chunks
    ).to_pylist() == library.encode(texts)


def test_word_table_is_limited_to_most_frequent_words(spark, model, library):
    docs = make_corpus(spark, ["often " * 50 + "sometimes " * 9 + "twice twice once"])
    table = build_word_table(docs, model, limit=2).sort_by("chunk").to_pydict()
    assert table == {
        "chunk": [" often", " sometimes"],
        "ids": library.encode(["often", "sometimes"]),
    }


@pytest.mark.parametrize("shared_words", [0, 100])
def test_handles_edge_case_rows(spark, model, library, shared_words):
    rows = [(None, "no id"), (1, None), (2, ""), (3, " "), (4, "twin"), (4, "twin")]
    rows += [(5, generate_text(700_000, 1)), (6, "x" * 50_000)]
    encoded_df = encode_pieces(
        make_corpus(spark, rows, **conflicting_columns("ids", "chunk")),
        model,
        shared_words,
    )
    result = decode_pieces(encoded_df, model).toArrow().to_pylist()
    assert [
        (row["doc_id"], row["ids"], row["decoded"], row["chunk"]) for row in result
    ] == [
        (doc_id, library.encode(text or ""), text or "", "the caller's")
        for doc_id, text in rows
    ]


def test_decoding_ignores_null_ids(spark, model):
    df = spark.sql(
        "SELECT * FROM VALUES (NULL), (array()), (array(1, NULL, 264, 2)) AS t(ids)"
    )
    assert [row.decoded for row in decode_pieces(df, model).collect()] == ["", "", "a"]


def test_handles_empty_input(spark, model):
    assert (
        encode_pieces(make_corpus(spark, []), model, decode_again=True).collect() == []
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir, library):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    result = collect_by_id(queries.piece_round_trip(spark, sample_dir))
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = library.encode(doc["text"])
        assert result.pop(doc["doc_id"])[1:] == (
            len(ids),
            digest(",".join(map(str, ids))),
            digest(library.decode(ids)),
        )
    assert not result
