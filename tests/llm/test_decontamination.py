"""Tests for benchmark decontamination, using synthetic questions and a substring search as the reference."""

import pyarrow.parquet as pq
import pytest

from medtally.llm import queries
from medtally.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tests.llm.support import (
    collect_by_id,
    conflicting_columns,
    make_corpus,
    generate_text,
)

QUESTION_TEMPLATE = (
    "{} sold {} {} of apples to {} and then {} paid {} back the sum of {} for them"
)
BENCHMARK_ITEMS = [
    QUESTION_TEMPLATE.format("Tom", 3, "kg", "Ann", "Ann", "Tom", 12),
    generate_text(40, "item"),
    "which river runs through both towns",
    "too short",
    "1 2 3 4 5 6 7 8 9 10 11 12 13 14",
    None,
    "",
]

CASES = {
    f"Homework: {BENCHMARK_ITEMS[0]}. Solve it.": [(0, False)],
    BENCHMARK_ITEMS[0].upper().replace(" ", ",\n "): [(0, False)],
    BENCHMARK_ITEMS[0].title(): [(0, False)],
    QUESTION_TEMPLATE.format(
        "Émile", "seven", "pounds", "Bo", "Bo", "Émile", "1,250.75"
    ): [(0, True)],
    QUESTION_TEMPLATE.format("Ann", 3, "kg", "Tom", "Tom", "Ann", 12): [(0, True)],
    QUESTION_TEMPLATE.format("Eve", 7, "pounds", "Bo", "Eve", "Bo", 20): [],
    QUESTION_TEMPLATE.format("Eve", 7, "pounds", "Eve", "Eve", "Eve", 20): [],
    QUESTION_TEMPLATE.format("Eve", 7, "crates", "Bo", "nobody", "Eve", 20): [],
    f"{generate_text(9, 1)} {' '.join(BENCHMARK_ITEMS[1].split()[5:18])} {generate_text(9, 2)}": [
        (1, False)
    ],
    f"{generate_text(9, 1)} {' '.join(BENCHMARK_ITEMS[1].split()[5:17])} {generate_text(9, 2)}": [],
    f"{BENCHMARK_ITEMS[1]} and so: Which river runs through both towns?": [
        (1, False),
        (2, False),
    ],
    "this is too short to tell": [],
    "21 22 23 24 25 26 27 28 29 30 31 32 33 34": [],
    BENCHMARK_ITEMS[4]: [(4, False)],
}


@pytest.mark.parametrize("broadcast_windows", [0, 1000])
def test_detects_copies_and_consistent_substitutions(spark, broadcast_windows):
    leaks = find_contamination(
        make_corpus(spark, CASES),
        make_corpus(spark, BENCHMARK_ITEMS, "item_id"),
        broadcast_windows=broadcast_windows,
    )
    expected = [
        (doc_id, *leak)
        for doc_id, doc_leaks in enumerate(CASES.values())
        for leak in doc_leaks
    ]
    assert sorted(leaks.select("doc_id", "item_id", "exchanged").collect()) == expected


def test_handles_edge_case_rows(spark):
    item = BENCHMARK_ITEMS[1]
    long_text = f"{generate_text(150_000, 1)} {'1,' * 20_000} {item}"
    rows = [
        (None, item),
        (1, None),
        (2, ""),
        (3, long_text),
        (4, item),
        (4, item),
        (4, "clean"),
    ]
    docs = make_corpus(
        spark, rows, **conflicting_columns("key", "window", "coverage", "item_id")
    )
    benchmark = make_corpus(
        spark,
        [(8, item), (8, item), (None, item), (9, item)],
        "item_id",
        **conflicting_columns("key", "doc_id"),
    )
    leaks = find_contamination(docs, benchmark)
    flagged = (
        flag_contaminated(docs, leaks)
        .select("doc_id", "contaminated", "item_ids", "coverage", "key")
        .collect()
    )
    contaminated = (True, [8, 9], 1.0, "the caller's")
    clean = (False, [], 0.0, "the caller's")
    expected = [
        (doc_id, *(contaminated if text and item in text else clean))
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, flagged), key=repr) == sorted(expected, key=repr)
    clean_df = drop_contaminated(docs, leaks)
    assert clean_df.columns == docs.columns and sorted(
        row[:2] for row in clean_df.collect()
    ) == [rows[1], rows[2], rows[6]]


def test_handles_empty_input(spark):
    assert (
        find_contamination(
            make_corpus(spark, []), make_corpus(spark, BENCHMARK_ITEMS, "item_id")
        ).collect()
        == []
    )
    assert (
        find_contamination(
            make_corpus(spark, CASES), make_corpus(spark, [], "item_id")
        ).collect()
        == []
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    expected = {
        doc["doc_id"]: [
            item["item_id"] for item in items if item["text"].lower() in text
        ]
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
        for text in [doc["text"].lower()]
    }
    result = collect_by_id(queries.benchmark_leaks(spark, sample_dir))
    assert (
        any(expected.values())
        and {doc_id: row.item_ids for doc_id, row in result.items()} == expected
    )
