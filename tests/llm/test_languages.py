"""Tests for language identification, using held-out accuracy and exact n-gram sets. The languages are synthetic."""

import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from medtally.llm import queries
from medtally.llm.languages import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.support import (
    collect_by_id,
    conflicting_columns,
    make_corpus,
    generate_text,
)

# Use more than eight languages so the model needs two planes. Adjacent languages share half of their letters.
ALPHABET = "abcdefghijklmnopqrstuvwxyzäöüßéèçñабвгдежз日本語漢字"
LANGUAGES = {f"l{n:02}": list(ALPHABET[4 * n : 4 * n + 8]) for n in range(11)}


def make_labelled_corpus(spark, docs_per_language: int = 5):
    texts = [
        (name, generate_text(150, (name, n), letters))
        for name, letters in LANGUAGES.items()
        for n in range(docs_per_language)
    ]
    return make_corpus(
        spark, [text for _, text in texts], lang=[name for name, _ in texts]
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_df = make_corpus(
        spark,
        [(None, None), (1, ""), (1, "zzz"), (2, "123")],
        lang=["l00", "l01", None, "l02"],
    )
    return train_language_model(make_labelled_corpus(spark).unionByName(edge_case_df))


def test_identifies_language_of_unseen_texts(spark, model):
    texts = [
        generate_text(12, "unseen", letters).upper().replace("SS", "ß")
        for letters in LANGUAGES.values()
    ]
    result = identify_languages(make_corpus(spark, texts), model).collect()
    assert [row.lang_pred for row in result] == list(LANGUAGES)
    assert all(0.5 < row.score <= 1 for row in result)


def test_score_matches_known_ngram_fraction_despite_false_positives(spark):
    def extract_ngrams(text: str) -> list[str]:
        text = f" {' '.join(re.findall('[a-z]+', text))} "
        return [
            text[start : start + n]
            for n in (2, 3, 4, 5)
            for start in range(len(text) - n + 1)
        ]

    train_text = generate_text(400, 1)
    test_text = generate_text(15_000, 2, list("abcdefghijklmnopqrstuvwxyz"))
    known_ngrams = set(extract_ngrams(train_text))
    known_fraction = sum(
        ngram in known_ngrams for ngram in extract_ngrams(test_text)
    ) / len(extract_ngrams(test_text))
    for slot_bits, tolerance in ((21, 0.001), (13, 0.02)):
        model = train_language_model(
            make_corpus(spark, [train_text], lang="only"), slot_bits=slot_bits
        )
        assert identify_languages(
            make_corpus(spark, [test_text]), model
        ).first().score == pytest.approx(known_fraction, abs=tolerance)
    assert model.false_positive_rates()[0] > 0.2


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(400_000, "long", LANGUAGES["l03"])
    rows = [
        (None, None),
        (1, ""),
        (2, "12 + 3 = 15 😀"),
        (3, long_text),
        (4, "a"),
        (4, "a"),
    ]
    result = identify_languages(
        make_corpus(spark, rows, **conflicting_columns("score", "lang", "gram")), model
    ).collect()
    assert [row.lang_pred for row in result] == [
        "und",
        "und",
        "und",
        "l03",
        "l00",
        "l00",
    ]
    assert [row.score for row in result[:3]] == [0, 0, 0] and result[
        0
    ].gram == "the caller's"


def test_breaks_ties_alphabetically(spark):
    model = train_language_model(
        make_corpus(spark, ["same text", "same text"], lang=["b", "a"])
    )
    assert (
        identify_languages(make_corpus(spark, ["same"]), model).first().lang_pred == "a"
    )


def test_filter_drops_unknown_and_unwanted_languages(spark, model):
    docs = make_corpus(
        spark,
        [
            generate_text(9, 1, LANGUAGES["l00"]),
            generate_text(9, 1, LANGUAGES["l05"]),
            "ελληνικό κείμενο",
            "42",
            None,
        ],
    )
    assert [row.doc_id for row in filter_by_language(docs, model).collect()] == [0, 1]
    assert [
        row.doc_id for row in filter_by_language(docs, model, wanted=["l05"]).collect()
    ] == [1]


def test_handles_empty_input(spark, model):
    assert identify_languages(make_corpus(spark, []), model).collect() == []
    empty_model = train_language_model(make_corpus(spark, [], lang=[]))
    docs = make_corpus(spark, ["words", "42"])
    assert [
        (row.lang_pred, row.score)
        for row in identify_languages(docs, empty_model).collect()
    ] == [("und", 0)] * 2
    assert [row.text for row in filter_by_language(docs, empty_model).collect()] == [
        "words"
    ]


def test_query_is_accurate_with_held_out_labels_masked(spark, sample_dir, tmp_path):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    held_out = {
        doc["doc_id"]: doc["lang"]
        for doc in docs
        if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    }
    masked = [
        {**doc, "lang": "hidden"} if doc["doc_id"] in held_out else doc for doc in docs
    ]
    pq.write_table(pa.Table.from_pylist(masked), tmp_path / "documents.parquet")
    result = collect_by_id(queries.document_languages(spark, str(tmp_path)))
    assert len(result) == len(docs) and {
        doc_id for doc_id, row in result.items() if row.held_out
    } == set(held_out)
    assert sum(
        result[doc_id].lang_pred == lang for doc_id, lang in held_out.items()
    ) >= 0.98 * len(held_out)
