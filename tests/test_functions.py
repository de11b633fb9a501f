"""Test column expressions against plain Python reference values."""

import math
from datetime import timedelta
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql.functions import col

from corate.functions.numbers import clamp, from_hundredths, hundredths
from corate.functions.parsing import as_decimal, as_integer, trim
from corate.functions.text import decimal_text, title_key
from corate.functions.times import time_bucket, utc_quarter
from tests.samples import make_timestamp, create_df


def assert_function_results(spark, column_fn, data_type: str, expected: dict) -> None:
    input_df = create_df(spark, [(value,) for value in expected], f"value {data_type}")
    results = [row[0] for row in input_df.select(column_fn(col("value"))).collect()]
    assert dict(zip(expected, results)) == expected


def test_rounding_of_ties(spark):
    ties = {
        1 / 8: 12,
        3 / 8: 38,
        5 / 8: 62,
        1 / 40: 3,
        3 / 40: 7,
        1 / 200: 1,
        3 / 200: 1,
    }
    assert_function_results(
        spark,
        hundredths,
        "double",
        ties | {-value: -rounded for value, rounded in ties.items()},
    )


def test_rounding_equals_exact_decimal_arithmetic(spark):
    values = {a / b for a in range(-60, 61) for b in range(1, 401)}
    midpoints = [(2 * n + 1) / 200 for n in (*range(3000), 10**9, 10**12)]
    values |= {
        math.nextafter(midpoint, toward)
        for midpoint in midpoints
        for toward in (0, midpoint, math.inf)
    }
    expected = {
        v: float(Decimal(v).quantize(Decimal("0.01"), ROUND_HALF_EVEN)) for v in values
    }
    assert_function_results(
        spark, lambda value: from_hundredths(hundredths(value)), "double", expected
    )


def test_rounding_avoids_negative_zero(spark):
    assert_function_results(
        spark,
        lambda v: from_hundredths(hundredths(v)).cast("string"),
        "double",
        {-0.001: "0.0"},
    )


def test_clamp(spark):
    assert_function_results(
        spark,
        lambda v: clamp(v, 0.5, 5.0),
        "double",
        {0.0: 0.5, 3.0: 3.0, 9.0: 5.0, None: None},
    )


def test_trim_strips_control_characters_but_preserves_non_ascii_spaces(spark):
    assert_function_results(
        spark,
        trim,
        "string",
        {"\0\t a b\r": "a b", "\u00a0a\x7f": "\u00a0a\x7f", " \t": ""},
    )


def test_integer_parsing(spark):
    valid_cases = {
        "010": 10,
        "+7": 7,
        "\0 -7\x1f": -7,
        "0" * 30 + "1": 1,
        str(-(2**63)): -(2**63),
    }
    invalid_inputs = [
        "",
        "+",
        "7.0",
        "1e3",
        "1 2",
        "\u0661",
        "7\x7f",
        "7\u2028",
        str(2**63),
        None,
    ]
    assert_function_results(
        spark, as_integer, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_decimal_parsing(spark):
    valid_cases = {
        "4": 4.0,
        "4.": 4.0,
        ".5": 0.5,
        " -1\t": -1.0,
        "5.0E-4": 0.0005,
        "+1e+2": 100.0,
    }
    invalid_inputs = [
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "4d",
        "0x1p3",
        "0,75",
        "1e",
        "\u00a04",
        None,
    ]
    assert_function_results(
        spark, as_decimal, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_decimal_text_avoids_scientific_notation(spark):
    texts = [
        "4.0",
        "0.5",
        "3.25",
        "-1.0",
        "0.0",
        "0.0005",
        "-0.0000123",
        "10000000.0",
        "-12345678.9",
    ]
    assert_function_results(
        spark, decimal_text, "double", {float(text): text for text in texts}
    )


def test_title_key(spark):
    keys = {
        "\tCAFE\u0301\u00a0 Noir\u3000": "caf\u00e9 noir",
        "Cafe!": "cafe!",
        "\u2003": "",
        None: None,
    }
    assert_function_results(spark, title_key, "string", keys)


def test_quarters_use_utc(spark):
    assert_function_results(
        spark,
        utc_quarter,
        "timestamp",
        {
            make_timestamp(-1): "2024-Q4",
            make_timestamp(): "2025-Q1",
            make_timestamp(-1, 1, 1970): "1969-Q4",
        },
    )


def test_time_buckets_have_equal_width_before_and_after_epoch(spark):
    buckets = {
        make_timestamp(hours, 1, 1970): bucket
        for hours, bucket in [(-7, -2), (-6, -1), (-1, -1), (0, 0), (6, 1)]
    }
    assert_function_results(
        spark,
        lambda value: time_bucket(value, timedelta(hours=6)),
        "timestamp",
        buckets,
    )
