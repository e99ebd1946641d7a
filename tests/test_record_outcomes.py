"""Test the classification of records as inserted, skipped or rejected."""

import re

from medtally.operators.outcomes import record_outcomes
from tests.support.comparing import values


def test_record_outcomes_classifies_wide_row_without_cell_level_shuffle(spark, capsys):
    position_exprs = (
        "'a' AS file_name",
        "'S' AS sheet_name",
        "1 AS row_no",
        "int(id) AS col_no",
    )
    cells_df = spark.range(200).union(spark.range(63, 65))
    records_df = cells_df.selectExpr(
        *position_exprs,
        "'stock' AS target",
        "IF(id = 7, 'bad_integer', NULL) AS reason"
    )

    outcomes_df = record_outcomes(
        records_df, spark.range(0, 200, 3).selectExpr(*position_exprs)
    )

    col_numbers = sorted([*range(200), 63, 64])
    expected = [
        (n, "rejected" if n == 7 else "skipped" if n % 3 else "inserted")
        for n in col_numbers
    ]
    assert values(outcomes_df, "col_no", "outcome") == expected
    outcomes_df.explain()
    assert not re.search(
        r"Exchange hashpartitioning\(.*col_no", capsys.readouterr().out
    )
