"""End-to-end tests for the corpus pipeline. The email address in the test data is fake."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from medtally.llm.inputs import load_piece_model
from tests.llm.support import generate_text

BENCHMARK_ITEM = generate_text(30, "item")
CLEAN_DOCUMENTS = [(n, generate_text(200, n)) for n in range(6)]
DIRTY_DOCUMENTS = [
    (10, None),
    (11, ""),
    (12, "1234 5678"),
    (13, "ελληνικό κείμενο χωρίς ετικέτα"),
    (14, CLEAN_DOCUMENTS[0][1]),
    (15, f"{CLEAN_DOCUMENTS[1][1]} bace"),
    CLEAN_DOCUMENTS[2],
    (16, f"{generate_text(50, 16)} {BENCHMARK_ITEM}"),
    (None, f"{generate_text(50, 17)} bace@example.org"),
]


def write_corpus_folder(path, rows) -> str:
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array(
            ["xx" if row in CLEAN_DOCUMENTS else None for row in rows], pa.string()
        ),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array([len(text or "") for _, text in rows], pa.int64()),
        "score": pa.array(["the caller's"] * len(rows), pa.string()),
    }
    pq.write_table(pa.table(columns), path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}), path / "benchmark.parquet"
    )
    return str(path)


def test_applies_all_pipeline_stages(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_corpus_folder(tmp_path, CLEAN_DOCUMENTS + DIRTY_DOCUMENTS)
    )
    assert result.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "score",
        "ids",
        "n_tokens",
    ]
    decode = load_piece_model().processor().decode
    expected = [*CLEAN_DOCUMENTS, (None, f"{generate_text(50, 17)} <EMAIL>")]
    actual = [
        (row.doc_id, decode(row.ids), row.n_chars, row.score)
        for row in result.collect()
    ]
    assert sorted(actual, key=repr) == [
        (doc_id, text, len(text), "the caller's") for doc_id, text in expected
    ]


@pytest.mark.parametrize(
    "rows", [[], DIRTY_DOCUMENTS[:3]], ids=["no documents", "none that stays"]
)
def test_empty_or_fully_filtered_input_returns_no_rows(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(spark, write_corpus_folder(tmp_path, rows)).collect() == []
    )
