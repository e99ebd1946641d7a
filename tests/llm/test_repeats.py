"""Tests for duplicate substring detection, checked against a brute-force count of all windows."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view

from medtally.llm import queries
from medtally.llm.repeats import find_duplicate_substrings, remove_duplicate_substrings
from medtally.llm.suffix_arrays import (
    anchored_runs,
    longest_previous_factors,
    build_suffix_array,
)
from tests.llm.support import (
    collect_by_id,
    conflicting_columns,
    make_corpus,
    generate_text,
)


def repeated_byte_masks(
    texts: list[str | None], window: int, skip_first: bool
) -> list[np.ndarray]:
    """Return a boolean mask per text marking the bytes covered by a repeated window."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    seen, masks = set(), []
    for text in texts:
        masks.append(np.zeros(len(text), bool))
        for start in range(len(text) - window + 1):
            if counts[substring := text[start : start + window]] > 1:
                masks[-1][start : start + window] |= substring in seen or not skip_first
                seen.add(substring)
    return masks


def spans(mask: np.ndarray) -> list[tuple[int, int]]:
    return list(
        itertools.batched(
            np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist(), 2
        )
    )


def assert_finds_all_repeats(spark, texts, window, **options):
    result = collect_by_id(
        find_duplicate_substrings(make_corpus(spark, texts), window, **options)
    )
    for column, skip_first in (("repeats", False), ("later_copies", True)):
        assert [result[i][column] for i in range(len(texts))] == list(
            map(spans, repeated_byte_masks(texts, window, skip_first))
        )


@given(st.text("abc", min_size=1, max_size=60))
def test_longest_previous_factors_match_brute_force(text):
    padded = np.frombuffer(text.encode() + bytes(len(text) - 1), np.uint8)
    factors = longest_previous_factors(
        *build_suffix_array(sliding_window_view(padded, len(text)).copy())
    )
    expected = [
        max(
            n
            for n in range(len(text) - i + 1)
            if not n or text.find(text[i : i + n]) < i
        )
        for i in range(len(text))
    ]
    assert factors.tolist() == expected


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=70), min_size=1, max_size=5),
    st.integers(1, 30),
    st.integers(0, 12),
)
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, anchor_length, extra_length
):
    window, anchors = anchor_length + extra_length, {}
    for text, runs in zip(
        texts, anchored_runs(pa.array(texts), window, anchor_length).to_pylist()
    ):
        starts = [
            (run["start"] + offset, run["anchor"])
            for run in runs
            for offset in range(run["windows"])
        ]
        assert [start for start, _ in starts] == list(range(len(text) - window + 1))
        assert all(
            anchors.setdefault(text[start : start + window], anchor) == anchor
            for start, anchor in starts
        )


def test_finds_duplicates_in_edge_case_texts(spark):
    passage = generate_text(60, "passage")
    long_text = generate_text(40_000, "long")
    texts = [
        None,
        "",
        passage[:199],
        passage[:200],
        f"{generate_text(30, 1)} {passage} {generate_text(30, 2)} {passage}",
        "a" * 1000,
        "xyz" * 67 + "xy",
        "é€" * 150,
        "\0" * 250,
        long_text,
        long_text[100_000:100_150],
        long_text[100_150:100_300],
        long_text[32_000:99_000],
    ]
    assert_finds_all_repeats(spark, texts, 200)


@pytest.mark.parametrize("window", [3, 40])
def test_splitting_skewed_buckets_does_not_change_result(spark, window):
    rng = random.Random(window)
    shared_text = generate_text(5, "common")[: window - 2]

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(window)))

    assert_finds_all_repeats(
        spark,
        [generate_noise() + shared_text + generate_noise() for _ in range(150)],
        window,
        bucket_fragments=2,
    )


def test_keeps_first_occurrence_and_preserves_other_columns(spark):
    rows = [(7, "éone two threeé"), (None, "Ãone two threeè"), (8, None)]
    rows += [(9, "twin twins"), (9, "twin twins"), (9, "other")]
    result = remove_duplicate_substrings(
        make_corpus(spark, rows, **conflicting_columns("key", "content", "removed")),
        min_bytes=8,
    ).collect()
    assert Counter(
        (row.doc_id, row.text, bytes(row.kept)) for row in result
    ) == Counter(
        [
            (None, "Ãone two threeè", "Ãone two threeè".encode()),
            (7, "é\ufffd", b"\xc3\xa9\xa9"),
            (8, None, b""),
            (9, "twin twins", b"twin twins"),
            (9, "twin twins", b"twin twins"),
            (9, "other", b"other"),
        ]
    )
    assert [row.repeats for row in result if row.text == "twin twins"] == [
        [(0, 10)]
    ] * 2
    assert {(row.key, row.content) for row in result} == {
        ("the caller's", "the caller's")
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_corpus(spark, [])).collect() == []


def test_query_matches_brute_force_on_small_sample(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    result = collect_by_id(queries.repeated_passages(spark, small_dir))
    for doc_id, text, mask in zip(
        docs["doc_id"],
        docs["text"],
        repeated_byte_masks(docs["text"], 200, False),
        strict=True,
    ):
        retained_hash = hashlib.sha256(
            np.frombuffer(text.encode(), np.uint8)[~mask]
        ).hexdigest()
        assert result[doc_id][:5] == (
            doc_id,
            len(mask),
            mask.sum(),
            len(spans(mask)),
            retained_hash,
        )
