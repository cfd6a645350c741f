"""Tests for string parsing and wall-clock arithmetic. The malformed inputs are synthetic."""

from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import partial

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions import clock
from tallyhouse.functions.text import (
    fingerprint,
    parse_amount,
    parse_time,
    normalize_label,
)


def evaluate_expression(spark, values, expression, data_type="STRING"):
    df = spark.createDataFrame(list(enumerate(values)), f"place INT, value {data_type}")
    results = df.select("place", expression(F.col("value")).alias("result")).collect()
    return [row.result for row in sorted(results, key=lambda row: row.place)]


def test_parse_time_accepts_day_first_format_with_optional_padding(spark):
    expected = {
        "05-06-2025 09:05": datetime(2025, 6, 5, 9, 5),
        "5-6-2025   9:5": datetime(2025, 6, 5, 9, 5),
        "29-02-2024 23:59": datetime(2024, 2, 29, 23, 59),
        "09-03-2025 02:30": datetime(2025, 3, 9, 2, 30),
        "01-01-0001 00:00": datetime(1, 1, 1),
    }
    assert evaluate_expression(spark, expected, parse_time) == list(expected.values())


def test_parse_time_returns_null_for_invalid_input(spark):
    inputs = [
        "29-02-2025 10:00",
        "01-13-2025 10:00",
        "01-01-2025 24:00",
        "01-01-2025 10:60",
    ]
    inputs += [
        "01-01-2025 10:00:00",
        "01-01-25 10:00",
        "01-01-0000 10:00",
        "2025-01-01 10:00",
    ]
    inputs += [
        " 01-01-2025 10:00",
        "01-01-2025 10:00 ",
        "01-01-2025 10:00\n",
        "01-01-2025\t10:00",
    ]
    inputs += ["01-01-2025", "٠١-٠١-2025 10:00", "x\n2025-01-01", "now", "", None]
    assert evaluate_expression(spark, inputs, parse_time) == [None] * len(inputs)


def test_parse_amount_rounds_to_four_decimal_places(spark):
    expected = {
        " +100 ": "100",
        "5.": "5",
        "-.5": "-0.5",
        "1.25E+2": "125",
        "0.00005": "0.0001",
        "-5e-5": "-0.0001",
        "99999999999999.99994": "99999999999999.9999",
        "0e99": "0",
        "1e-999999999": "0",
        "0" * 60 + "7." + "0" * 60: "7",
    }
    assert evaluate_expression(spark, expected, parse_amount) == list(
        map(Decimal, expected.values())
    )


def test_parse_amount_returns_null_for_invalid_input(spark):
    inputs = [
        "1,200",
        "$5",
        "NaN",
        "inf",
        "1e14",
        "99999999999999.99995",
        "1e999999999",
        "5d",
    ]
    inputs += ["\t5", "5\n", "- 5", ".", "1e", "0x10", "１２", "", None]
    assert evaluate_expression(spark, inputs, parse_amount) == [None] * len(inputs)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.decimals(-(10**13), 10**13, places=7), min_size=50, max_size=50))
def test_parse_amount_matches_python_decimal(spark, numbers):
    expected = [number.quantize(Decimal("0.0001"), ROUND_HALF_UP) for number in numbers]
    inputs = [f"{number:f}" for number in numbers] + [
        f"{number:e}" for number in numbers
    ]
    assert evaluate_expression(spark, inputs, parse_amount) == expected * 2


def test_minutes_between_ignores_dst_and_rounds_down(spark):
    start = datetime(2025, 3, 9, 1, 30)
    seconds = [3600, 7200, 59.9, -0.000001, -60, -60.5]
    end_times = [start + timedelta(seconds=elapsed) for elapsed in seconds]
    minutes_since_start = partial(clock.minutes_between, clock.moment(start))
    assert evaluate_expression(
        spark, end_times, minutes_since_start, "TIMESTAMP_NTZ"
    ) == [60, 120, 0, -1, -1, -2]
    assert evaluate_expression(
        spark, end_times[:1], clock.time_text, "TIMESTAMP_NTZ"
    ) == ["2025-03-09 02:30:00"]


def test_normalize_label_lowercases_and_trims(spark):
    labels = evaluate_expression(
        spark, [" GW_FJÖRD ", "  ", None], lambda _: normalize_label("value")
    )
    assert labels == ["gw_fjörd", None, None]


def test_fingerprints_differ_exactly_when_rows_differ(spark):
    noon = datetime(2025, 1, 1, 12)
    rows = [("a", None, noon), (None, "a", noon), ("a", "", noon), ("", "a", noon)]
    rows += [("a", None, noon + timedelta(microseconds=1))]
    df = spark.createDataFrame(rows * 2, "x STRING, y STRING, time TIMESTAMP_NTZ")
    assert df.select(fingerprint(df.columns)).distinct().count() == len(rows)
