"""Edge case tests for column expressions."""

from datetime import date

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from stridebook.functions import clock, units, values
from tests.support.compare import collect_rows
from tests.support.tables import at, ms

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def apply_column_function(spark, function, inputs, dtype):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {dtype}")
    return [result for (result,) in collect_rows(df.select(function(col("value"))))]


@few_examples
@given(numbers=st.lists(st.floats(-1e12, 1e12), min_size=50))
@example(numbers=[n / 20 for n in range(-400, 25_000)])
@example(numbers=[0.25, 0.35, 0.45, -0.0, -0.001, 1234567.89, float("inf")])
def test_one_decimal_matches_python_float_formatting(spark, numbers):
    assert apply_column_function(spark, values.one_decimal, numbers, "double") == [
        f"{n:.1f}" for n in numbers
    ]


def test_one_decimal_formats_missing_values_as_nan(spark):
    assert apply_column_function(
        spark, values.one_decimal, [None, float("nan")], "double"
    ) == ["NaN", "NaN"]


@few_examples
@given(numbers=st.lists(st.floats(allow_nan=False), min_size=50))
def test_magnitude_band_is_non_decreasing(spark, numbers):
    bands = apply_column_function(
        spark, values.magnitude_band, sorted(numbers), "double"
    )
    assert bands == sorted(bands)


def test_epoch_conversions_ignore_session_time_zone(spark):
    timestamps = [
        "1969-12-31 23:59:59.999",
        "2024-11-03 01:30",
        "2025-03-09 02:30:00.001",
    ]
    epoch_ms = [ms(ts) for ts in timestamps]
    assert apply_column_function(spark, clock.timestamp_from_ms, epoch_ms, "long") == [
        at(ts) for ts in timestamps
    ]
    assert apply_column_function(spark, clock.date_from_ms, epoch_ms, "long") == [
        at(ts).date() for ts in timestamps
    ]
    epoch_us = apply_column_function(
        spark, lambda c: clock.to_epoch_us(clock.timestamp_from_ms(c)), epoch_ms, "long"
    )
    assert epoch_us == [millis * 1000 for millis in epoch_ms]


@pytest.mark.parametrize("convert", [clock.timestamp_from_ms, clock.date_from_ms])
def test_out_of_range_epoch_values_become_null(spark, convert):
    assert (
        apply_column_function(spark, convert, [-(2**63), 2**63 - 1, None], "long")
        == [None] * 3
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    inputs = [
        "2024-02-29",
        "2025-02-29",
        "2025-1-5",
        "2025-01-05\n",
        " 2025-01-05",
        "0000-01-01",
    ]
    assert (
        apply_column_function(spark, clock.parse_date, inputs, "string")
        == [date(2024, 2, 29)] + [None] * 5
    )


def test_pace_is_zero_for_non_positive_distance_even_with_null_duration(spark):
    null_duration = lit(None).cast("long")
    distances = [0.0, -1.0, 5.0, None]
    paces = apply_column_function(
        spark, lambda metres: units.pace(null_duration, metres), distances, "double"
    )
    assert paces == [0.0, 0.0, None, None]


def test_run_and_health_miles_use_different_conversion_factors(spark):
    assert apply_column_function(spark, units.run_miles, [1609.34], "double") == [1.0]
    assert apply_column_function(spark, units.health_miles, [1609.34], "double") == [
        pytest.approx(0.9999972)
    ]
