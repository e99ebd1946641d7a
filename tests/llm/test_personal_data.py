"""Tests for PII detection, using simple regexes as the reference. All addresses, numbers and passwords are fake."""

import hashlib
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from medtally.llm import queries
from medtally.llm.personal_data import (
    RECOGNIZERS,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.support import collect_by_id, conflicting_columns, make_corpus


def is_card(text: str) -> bool:
    digits = re.sub(r"\D", "", text)[::-1]
    luhn_sum = sum(
        int("0246813579"[int(digit)] if index % 2 else digit)
        for index, digit in enumerate(digits)
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(re.sub(r"\D", "", text)) <= 15,
    ),
}

FRAGMENTS = [
    *"a.@+-_ (😀\n01",
    "a@b.c",
    "1.2.3.4",
    "256",
    "4111 1111",
    "1111-1111",
    "+1 (555) 010",
    "0000000",
]


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join))
def test_linear_time_patterns_with_prefilters_match_reference(text):
    spans = [
        span
        for recognizer in RECOGNIZERS[:4]
        if re.search(recognizer.hint, text)
        for span in recognizer.spans(text)
    ]
    assert sorted(
        (span[:3] for span in spans), key=lambda span: span[1]
    ) == find_reference_spans(text)


def test_redaction_uses_checksums_and_context(spark):
    cases = {
        "😀 write to jo.doe@example.org.": "😀 write to <EMAIL>.",
        "4111 1111 1111 1111 but not 4111 1111 1111 1112": "<CARD> but not 4111 1111 1111 1112",
        "order 4111111111111111, version 10.0.0.1, 10.0.0.256": "order <CARD>, version <IP>, 10.0.0.256",
        "GB82 WEST 1234 5698 7654 32 OR GB83 WEST 1234 5698 7654 32": "<IBAN> OR GB83 WEST 1234 5698 7654 32",
        "call 555-010-0199": "call <LOCAL_PHONE>",
        "shelf 555-010-0199": "shelf 555-010-0199",
        "call +1 (555) 010-0199": "call <PHONE>",
        "SSN 123-45-6789, SSN 666-45-6789": "SSN <SSN>, SSN 666-45-6789",
        "row 123-45-6789": "row 123-45-6789",
        "from 2001:db8::8a2e:7334 at 12:30:45": "from <IPV6> at 12:30:45",
        'password = "madeup4test"': 'password = "<CREDENTIAL>"',
        "colour=ff00aa11": "colour=ff00aa11",
        "+15550100199@example.org": "<EMAIL>",
    }
    assert [
        row.text for row in redact_personal_data(make_corpus(spark, cases)).collect()
    ] == list(cases.values())


def test_detects_adjacent_numbers(spark):
    cases = {
        "4111 1111 1111 1111 12/29": "<EMBEDDED_CARD> 12/29",
        "no. 7 3782-822463-10005": "no. 7 <EMBEDDED_CARD>",
        "4111111111111111 5555555555554444": "<EMBEDDED_CARD> <EMBEDDED_CARD>",
        "4111 1111 1111 1111 5555 5555 5555 4444": "<EMBEDDED_CARD> <EMBEDDED_CARD>",
        "+1 (555) 010-0199 4111111111111111": "<EMBEDDED_PHONE> <EMBEDDED_CARD>",
        "4111111111111112 5555555555554445": "4111111111111112 5555555555554445",
        "table 4111 1111 1111 1111 1111": "table 4111 1111 1111 1111 1111",
    }
    assert [
        row.text for row in redact_personal_data(make_corpus(spark, cases)).collect()
    ] == list(cases.values())
    mixed_df = make_corpus(
        spark,
        [
            "4111111111111111 or 4111111111111111 12/29 or +15550100199 or +15550100199 123457"
        ],
    )
    kinds = [span.kind for span in find_personal_data(mixed_df).first().personal_data]
    assert kinds == ["card", "embedded_card", "phone", "embedded_phone"]


def test_context_adjusts_score(spark):
    result = find_personal_data(
        make_corpus(spark, ["host 10.0.0.1", "10.0.0.1", "version 10.0.0.1"])
    ).collect()
    assert [row.personal_data[0].score for row in result] == pytest.approx(
        [1.0, 0.7, 0.5]
    )


def test_handles_edge_case_rows(spark):
    long_text = "a" * 1_000_000 + " " + "7" * 1_000_000 + ".1.1.1 a@b.c"
    rows = [(None, None), (1, ""), (2, long_text), (3, "a@b.c"), (3, "a@b.c")]
    docs = make_corpus(spark, rows, **conflicting_columns("personal_data", "kind"))
    spans = [
        [span[:3] for span in row.personal_data]
        for row in find_personal_data(docs).collect()
    ]
    assert spans == [
        [],
        [],
        [("email", len(long_text) - 5, len(long_text))],
        [("email", 0, 5)],
        [("email", 0, 5)],
    ]
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.collect()] == [
        None,
        "",
        long_text[:-5] + "<EMAIL>",
        "<EMAIL>",
        "<EMAIL>",
    ]


def test_handles_empty_input(spark):
    assert find_personal_data(make_corpus(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    result = collect_by_id(queries.personal_data_spans(spark, sample_dir))
    for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        row, spans = result.pop(doc["doc_id"]), find_reference_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_DETECTORS
        ] == serialized_spans
    assert not result
