import math
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.builders import make_single_column_df
from wattloom.functions import text
from wattloom.functions.times import (
    as_utc,
    floor_time,
    timestamp_literal,
    rescale_time,
    utc_date,
)
from wattloom.functions.values import round_half_even, round_half_up, truncate

few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)
TIMESTAMP = pa.timestamp("us", "UTC")


def apply_to_values(spark, function, values, data_type=pa.string()):
    result = make_single_column_df(spark, values, data_type).select(
        function(col("value"))
    )
    return [
        as_utc(v) if isinstance(v, datetime) else v
        for v in result.toArrow()[0].to_pylist()
    ]


def test_parse_time_returns_same_timestamp_for_both_formats(spark):
    inputs = [
        "2024-04-01 00:00:00",
        "2024-03-31T20:00:00-04:00",
        "2024-04-01T00:00:00.000Z",
    ]
    assert apply_to_values(spark, text.parse_time, inputs) == [as_utc("2024-04-01")] * 3


def test_parse_time_is_stricter_than_cast(spark):
    inputs = [
        "6443",
        "12:30",
        "yesterday",
        "2024-04-01",
        "2024-04-01 00:00:00 UTC",
        None,
    ]
    assert apply_to_values(spark, text.parse_time, inputs) == [None] * len(inputs)


def test_id_and_number_parsing(spark):
    assert apply_to_values(spark, text.parse_id, [" 07 ", "+7", "7.0", "1" * 19]) == [
        7,
        None,
        None,
        None,
    ]
    numbers = [" -1.5e2 ", "NaN", "512.0d", "1e15", ".5", "999999999999999"]
    assert apply_to_values(spark, text.parse_number, numbers) == [
        -150,
        None,
        None,
        None,
        None,
        10**15 - 1,
    ]


def test_very_long_line_is_fully_validated(spark):
    line = "time" + ", 1e2" * 200_000

    def is_valid(value):
        return text.cells_are_valid(value, ",", skip=1)

    assert apply_to_values(spark, is_valid, [line, f"{line},x", f"{line},-1e15"]) == [
        True,
        False,
        False,
    ]


@few_examples
@given(st.lists(st.floats(), min_size=200, max_size=200))
def test_format_number_uses_shortest_plain_decimal(spark, values):
    def format_expected(value: float) -> str:
        digits = format(Decimal(repr(value + 0.0)), "f")
        return (
            (digits if "." in digits else f"{digits}.0") if math.isfinite(value) else ""
        )

    values += [-0.0, 870.0, 1e7, 12345678.5, 2e23, 2.0**-44, 1e-3, 9.99e-4]
    values += [i * 5e-324 for i in range(1, 2_500)]
    assert apply_to_values(spark, text.format_number, values, pa.float64()) == [
        *map(format_expected, values)
    ]


def test_array_formatting_matches_scalar_formatting(spark):
    def format_csv(values):
        return text.format_numbers(values, ",")

    expected = {
        "1.5,,870.0": [1.5, None, 870.0],
        "1.0,0.0": [1.0, -0.0],
        "1.0,,": [1.0, math.nan, math.inf],
        "10000000.0": [1e7],
        "0.000999": [9.99e-4],
        ",": [None, None],
    }
    assert apply_to_values(
        spark, format_csv, [*expected.values()], pa.list_(pa.float64())
    ) == [*expected]


@few_examples
@given(st.lists(st.datetimes(datetime(1000, 1, 1)), min_size=100, max_size=100))
def test_format_time_includes_fractional_seconds_only_when_nonzero(spark, times):
    times += [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 59, 59, 10)]
    assert apply_to_values(spark, text.format_time, times, TIMESTAMP) == [
        str(time) for time in times
    ]


def test_rounding_rules(spark):
    values = [10.5, 11.5, -12.5, 0.49999999999999994, -2.9]
    assert apply_to_values(spark, round_half_up, values, pa.float64()) == [
        11,
        12,
        -13,
        0,
        -3,
    ]
    assert apply_to_values(spark, round_half_even, values, pa.float64()) == [
        10,
        12,
        -12,
        0,
        -3,
    ]
    assert apply_to_values(spark, truncate, values, pa.float64()) == [
        10,
        11,
        -12,
        0,
        -2,
    ]


def test_calendar_arithmetic_floors_pre_epoch_timestamps(spark):
    times = [as_utc("1969-12-31 23:59:59.999999")]
    assert apply_to_values(spark, lambda t: floor_time(t, 900), times, TIMESTAMP) == [
        as_utc("1969-12-31 23:45")
    ]
    assert apply_to_values(spark, utc_date, times, TIMESTAMP) == [times[0].date()]


def test_rescaling_is_exact_over_millennia(spark):
    origin = as_utc("1000-01-01")
    far_future = as_utc("9000-01-01 00:00:00.000029")
    rescaled = apply_to_values(
        spark,
        lambda t: rescale_time(t, timestamp_literal(origin), origin, 60),
        [far_future],
        TIMESTAMP,
    )
    assert rescaled == [origin + (far_future - origin) // 15]
