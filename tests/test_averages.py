from datetime import UTC, datetime, timedelta

import pytest

from tests.builders import make_timestamp, make_df, reading, collect_sorted_rows
from wattloom.jobs.averages import backfill_averages
from wattloom.operators.averages import (
    HOURLY,
    Windows,
    average_rows,
    stamp_emit_time,
    windowed_mean,
)


@pytest.fixture
def readings(spark):
    values = [
        *(
            (1, "00:00", 10.9),
            (1, "00:15", 11.9),
            (1, "00:30", 20.0),
            (1, "00:45", 30.5),
        ),
        *(
            (2, "00:00", 5.0),
            (2, "00:15", None),
            (2, "01:00", -2.9),
            (3, "00:00", None),
        ),
    ]
    return make_df(
        spark,
        "meter_readings",
        [reading(b, make_timestamp(time), gen) for b, time, gen in values],
    )


def test_values_are_truncated_before_the_mean_and_rounded_after(readings, tmp_path):
    averages = backfill_averages(readings, str(tmp_path / "averages"), HOURLY)
    assert collect_sorted_rows(averages.read().drop("window_date")) == [
        (make_timestamp("23:30", -1), 1, 2, 10.5, 11, 10, 10),
        (make_timestamp("23:30", -1), 2, 1, 5.0, 5, 5, 5),
        (make_timestamp("00:00"), 1, 4, 17.75, 18, 18, 17),
        (make_timestamp("00:00"), 2, 1, 5.0, 5, 5, 5),
        (make_timestamp("00:30"), 1, 2, 25.0, 25, 25, 25),
        (make_timestamp("00:30"), 2, 1, -2.0, -2, -2, -2),
        (make_timestamp("01:00"), 2, 1, -2.0, -2, -2, -2),
    ]


def test_backfill_overwrites_previous_output(readings, tmp_path):
    backfill_averages(readings, str(tmp_path), HOURLY)
    averages = backfill_averages(
        readings.filter("building_id = 2"), str(tmp_path), HOURLY
    )
    assert averages.read().count() == 4


def test_odd_window_size_gives_fractional_second_slide(readings):
    means = windowed_mean(readings.filter("gen = 5"), Windows(5))
    assert collect_sorted_rows(means, "window_start") == [
        (make_timestamp("23:59:57.5", -1),),
        (make_timestamp("00:00"),),
    ]


@pytest.mark.parametrize("offset", [300, 1_500, -900])
def test_period_and_offset_are_independent_of_window_size(readings, offset):
    means = windowed_mean(readings.filter("gen = 5"), Windows(3_000, 1_200, offset))
    assert collect_sorted_rows(means, "window_start") == [
        (make_timestamp("23:25", -1),),
        (make_timestamp("23:45", -1),),
    ]


def test_rejects_invalid_period_and_rounding_mode(readings):
    with pytest.raises(ValueError, match="period"):
        Windows(60, 61)
    with pytest.raises(ValueError, match="rounding"):
        average_rows(windowed_mean(readings), "ceiling")


def test_emit_time_defaults_to_current_time(readings):
    (emit_time,) = {
        row[0] for row in collect_sorted_rows(stamp_emit_time(windowed_mean(readings)))
    }
    assert abs(datetime.now(UTC) - emit_time) < timedelta(minutes=5)
