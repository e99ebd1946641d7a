"""Tests for license scanning, using notices absent from the training data. Authors and products are fictional."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from medtally.llm import queries
from medtally.llm.licenses import scan_licenses, train_license_model
from medtally.llm.paragraphs import split_paragraphs
from tests.llm.support import (
    collect_by_id,
    conflicting_columns,
    make_corpus,
    generate_text,
)

UNSEEN_NOTICES = {
    "Frobnicator is provided under the terms of the MIT license.": ("mit", "MIT"),
    "All code here is under the Apache License, Version 2.0": ("apache", "Apache-2.0"),
    "Photos by A. Nobody, shared under CC BY-SA 3.0": ("cc-by-sa", "CC-BY-SA"),
    "Content is under a Creative Commons Attribution-NonCommercial-ShareAlike licence": (
        "cc-by-nc",
        "CC-BY-NC-SA",
    ),
    "This dataset is licensed under CC BY 4.0.": ("cc-by", "CC-BY"),
    "The library is licensed under the GNU Lesser General Public License.": (
        "lgpl",
        "LGPL",
    ),
    "// SPDX-License-Identifier: AGPL-3.0-or-later": ("agpl", "AGPL-3.0"),
    "© 2021 Example Ltd. ALL RIGHTS RESERVED.": ("proprietary", "proprietary"),
    (
        "# Frobnicator is free software; you can redistribute it and/or\r\n"
        "# modify it under the terms of the GNU General Public License\r\n"
        "# as published by the Free Software Foundation; either version 2\r\n"
        "# of the License, or (at your option) any later version."
    ): ("gpl", "GPL-2.0"),
    (
        " * Redistribution and use in source and binary forms, with or without\n"
        " * modification, are permitted provided that these conditions are met:"
    ): ("bsd", "BSD"),
}

NON_LICENSE_TEXTS = [
    "He lost his license after the general election.",
    "Researchers at MIT released a report.",
    "Sie kam mit",
    "The Apache lived in the south-west.",
    "The rights to the novel were reserved for a studio.",
    "Licensed under the Frobnicator Community Agreement.",
    "Tickets are available under the bridge.",
    "A version of the story is in the public record.",
]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        None,
        "",
        *["Released under the MIT License."] * 100,
        *(generate_text(30, n) for n in range(200)),
    ]
    return train_license_model(
        make_corpus(
            spark, [(None, "no id"), *texts], **conflicting_columns("draw", "line")
        )
    )


def confirmed(row) -> list[tuple[str, str]]:
    return [
        (finding.family, finding.license)
        for finding in row.license_findings
        if finding.confirmed
    ]


def test_wrapped_lines_form_one_paragraph():
    texts = ["One.\ntwo\nthree\n\n" + "x" * 101 + "\nfive", "", "six\n"]
    paragraphs = split_paragraphs(pa.array(["left out", *texts])[1:])
    assert list(
        zip(paragraphs.text, paragraphs.line, paragraphs.contents.to_pylist())
    ) == [
        (0, 1, "One.\n"),
        (0, 2, "two\nthree\n\n"),
        (0, 5, "x" * 101 + "\n"),
        (0, 6, "five"),
        (1, 1, ""),
        (2, 1, "six\n"),
    ]


def test_identifies_family_and_license_of_unseen_notices(spark, model):
    result = scan_licenses(make_corpus(spark, UNSEEN_NOTICES), model).collect()
    assert list(map(confirmed, result)) == [
        [expected] for expected in UNSEEN_NOTICES.values()
    ]


def test_non_license_text_has_no_findings(spark, model):
    result = scan_licenses(make_corpus(spark, NON_LICENSE_TEXTS), model).collect()
    assert [
        (row.text, row.license_findings) for row in result if row.license_findings
    ] == []


def test_prediction_without_similar_template_is_unconfirmed(spark, model):
    [finding] = scan_licenses(
        make_corpus(spark, ["Licensed under the Mozilla Public terms, or MPL"]), model
    ).first()[-1]
    assert (finding.family, finding.confirmed) == ("mpl", False)


def test_handles_edge_case_rows(spark, model):
    long_text = (
        "A line.\n" * 200_000
        + f"{generate_text(50_000, 1)}. Released under the MIT License.\nAll rights reserved."
    )
    rows = [
        (None, None),
        (1, ""),
        (2, "\n"),
        (3, long_text),
        (4, "License: ISC"),
        (4, "License: ISC"),
    ]
    result = scan_licenses(
        make_corpus(spark, rows, **conflicting_columns("license_findings", "family")),
        model,
    ).collect()
    assert [
        [(finding.line, finding.family) for finding in row.license_findings]
        for row in result
    ] == [
        *[[]] * 3,
        [(200_001, "mit"), (200_002, "proprietary")],
        *[[(1, "isc")]] * 2,
    ]


def test_handles_empty_input(spark):
    model = train_license_model(make_corpus(spark, []))
    assert scan_licenses(make_corpus(spark, []), model).collect() == []
    scanned_df = scan_licenses(
        make_corpus(spark, ["Licensed under the MIT License."]), model
    )
    assert confirmed(scanned_df.first()) == [("mit", "MIT")]


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    family_by_keyword = {
        "Apache": "apache",
        "CC BY-NC": "cc-by-nc",
        "GNU General": "gpl",
        "MIT Lic": "mit",
        "rights res": "proprietary",
    }
    result = collect_by_id(queries.declared_licenses(spark, sample_dir))
    expected = {
        doc["doc_id"]: ",".join(
            family
            for keyword, family in family_by_keyword.items()
            if keyword in doc["text"]
        )
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    assert (
        any(expected.values())
        and {doc_id: row.families for doc_id, row in result.items()} == expected
    )
