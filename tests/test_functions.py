"""Example-based and property-based tests for the column functions."""

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from medtally.functions import cells, messages, numbers, periods, text
from tests.support.one_by_one import integer


def apply_column_function(spark, function, inputs, data_type="string") -> dict:
    inputs = list(inputs)
    df = spark.createDataFrame(list(enumerate(inputs)), f"n int, value {data_type}")
    return {
        inputs[n]: result
        for n, result in df.select("n", function(col("value"))).collect()
    }


def assert_function_results(
    spark, function, expected: dict, data_type="string"
) -> None:
    assert apply_column_function(spark, function, expected, data_type) == expected


def test_to_integer(spark):
    valid = {
        "-12.5": -13,
        "1e3": 1000,
        "\x0b 7\r\n": 7,
        "+.5": 1,
        "5.": 5,
        "-0.4": 0,
        "2147483647.49": 2**31 - 1,
        "-2147483648": -(2**31),
        "2.4" + "9" * 60: 2,
        "0" * 60 + "12": 12,
        "0e999": 0,
        "1e-999999999": 0,
    }
    invalid = [
        None,
        "",
        " ",
        "1,000",
        "NaN",
        "inf",
        "=1",
        "1d",
        "0x1",
        "1_0",
        "٣",
        ".",
        "1e",
        "\xa07",
        "\x017",
    ]
    invalid += ["2147483647.5", "-2147483649", "1e999999999", "9" * 400, "7\nx"]
    assert_function_results(spark, numbers.to_integer, valid | dict.fromkeys(invalid))


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.from_regex(
            r"[ ]?[+-]?[0-9]{0,11}(\.[0459]{0,4})?([eE]-?[0-9]{1,2})?", fullmatch=True
        ),
        min_size=60,
    )
)
def test_to_integer_matches_decimal_arithmetic(spark, inputs):
    assert_function_results(
        spark, numbers.to_integer, {value: integer(value) for value in inputs}
    )


def test_clean_key_removes_apostrophes_before_trimming(spark):
    assert_function_results(
        spark,
        text.clean_key,
        {"' F001": "F001", "\tO'Dell  Rd\n": "ODell  Rd", "\xa0x": "\xa0x", None: None},
    )


def test_clean_label_replaces_double_spaces_in_one_pass(spark):
    assert_function_results(
        spark,
        text.clean_label,
        {"a  b": "a b", "a   b": "a  b", "a    b": "a  b", "a ' b ": "a b"},
    )


def test_month_labels(spark):
    assert_function_results(
        spark,
        text.month_label,
        {" JAN\t": "Jan", "jan.feb": "Jan.feb", "a b": "A B", " ": "", "1ST": "1st"},
    )
    assert_function_results(
        spark, text.month_label, {"ǆa": "Ǆa", "ﬁn": "FIn", "a  b": "A  B", None: None}
    )


def test_cell_text_strips_zero_fraction_only_from_numeric_cells(spark):
    expected = {
        ("number", "60.0"): "60",
        ("number", "600"): "600",
        ("number", "1.50"): "1.50",
        ("text", "6.0"): "6.0",
    }
    assert_function_results(
        spark,
        cells.cell_text,
        expected | {None: None},
        "struct<kind: string, text: string>",
    )


def test_row_ids(spark):
    valid_ids = [
        ("number", "1"),
        ("text", "0"),
        ("text", " "),
        ("formula", "=0"),
        ("bool", "True"),
        (None, "0"),
    ]
    invalid_ids = [
        None,
        ("text", None),
        ("text", ""),
        ("number", "0"),
        ("number", "-0.0e3"),
        ("bool", "FALSE"),
    ]
    expected = dict.fromkeys(valid_ids, True) | dict.fromkeys(invalid_ids, False)
    assert_function_results(
        spark, cells.is_row_id, expected, "struct<kind: string, text: string>"
    )


def test_parses_period_from_file_name(spark):
    january = datetime.date(2017, 1, 1)
    expected = {
        "r-JAN_2017_v2.xlsx": ("Jan", "2017", january),
        "r-Jan_2017-final.xlsx": ("Jan", "2017", january),
        "r-Jan.xlsx_2017.xlsx.xlsx": ("Jan", "2017", january),
        "r-Jan_2017.XLSX": ("Jan", "2017.XLSX", None),
        "r-January_2017.xlsx": ("January", "2017", None),
        "r-Jan_1999.xlsx": ("Jan", "1999", None),
        "r-Jan_2017\n": ("Jan", "2017\n", None),
        "-_": ("", "", None),
        "report.xlsx": (None, None, None),
        "a-b-Jan_2017.xlsx": (None, None, None),
    }
    parsers = (periods.file_month, periods.file_year, periods.file_month_start)
    assert_function_results(
        spark, lambda name: struct(*(parse(name) for parse in parsers)), expected
    )


def test_periods_map_to_a_bounded_set_of_partitions(spark):
    facts = [
        (2023, "MAY"),
        (2023, "Q1"),
        (2023, ""),
        (23, "May"),
        (-(2**31), "May"),
        (2**31 - 1, "May"),
    ]
    df = spark.createDataFrame(facts, "period_year int, period_month string")
    assert [row[0] for row in df.select(periods.period_of_fact()).collect()] == [
        202305,
        202300,
        202300,
        0,
        0,
        0,
    ]
    assert (
        df.filter(
            (periods.period_of_fact() == 202305) & periods.in_years_of([202305])
        ).count()
        == 1
    )
    assert df.filter(periods.in_years_of([0])).count() == 3


def test_single_line_replaces_line_breaks_with_spaces(spark):
    assert_function_results(spark, messages.single_line, {"a\r\nb\nc\rd": "a b c d"})
