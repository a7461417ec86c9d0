"""Sequential time-series models over each building's hourly loads.

Each step depends on the previous one, so a building's series runs in a single task. It is first
aggregated to one row per hour: 8,760 rows a year, however many readings the building sent.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_seconds

from wattloom.functions.times import SECONDS_PER_HOUR, HOURS_PER_DAY, period_index
from wattloom.models.buildings import map_buildings
from wattloom.operators.loads import hourly_loads

_SMOOTHED_SCHEMA = (
    "hour_start bigint, load_wh double, expected_wh double, level_wh double"
)
_SEGMENTS_SCHEMA = "segment_no int, first_hour bigint, last_hour bigint, n_hours bigint, mean_wh double"
# Splits whose gains are within this relative tolerance count as tied.
_TIE_TOLERANCE = 1e-12


def smoothed_load_level(
    readings: DataFrame, level_gain: float = 0.1, season_gain: float = 0.3
) -> DataFrame:
    """Apply exponential smoothing with a level and additive seasonality by UTC hour of day.

    `expected_wh` is the one-step-ahead forecast, and `level_wh` the level after each observation.
    """

    def smooth(hours: np.ndarray, loads: np.ndarray) -> tuple:
        seasonal = [0.0] * HOURS_PER_DAY
        forecasts, levels = [np.nan], [float(loads[0])]
        for load, hour in zip(loads[1:].tolist(), (hours[1:] % HOURS_PER_DAY).tolist()):
            forecasts.append(levels[-1] + seasonal[hour])
            error = load - forecasts[-1]
            levels.append(levels[-1] + level_gain * error)
            seasonal[hour] += season_gain * error
        return hours, loads, forecasts, levels

    smoothed = map_buildings(
        _hourly_series(readings), "hours", smooth, _SMOOTHED_SCHEMA
    )
    return _hours_to_timestamps(smoothed, "hour_start")


def level_shift_segments(
    readings: DataFrame, min_hours: int = 72, min_gain: float = 0.1
) -> DataFrame:
    """Split each building's history at sustained shifts in mean load (binary segmentation).

    A split must leave at least `min_hours` loads on each side and reduce the sum of squared
    deviations from the mean by more than the fraction `min_gain`.
    """

    def segment(hours: np.ndarray, loads: np.ndarray) -> tuple:
        starts, stops = np.array(list(_find_segments(loads, min_hours, min_gain))).T
        lengths = stops - starts
        means = np.add.reduceat(loads, starts) / lengths
        return (
            np.arange(len(starts)) + 1,
            hours[starts],
            hours[stops - 1],
            lengths,
            means,
        )

    segments = map_buildings(
        _hourly_series(readings), "hours", segment, _SEGMENTS_SCHEMA
    )
    return _hours_to_timestamps(segments, "first_hour", "last_hour")


def _hourly_series(readings: DataFrame) -> DataFrame:
    """Return hourly `loads`, indexed by `hours` since the epoch."""
    hours = period_index("hour_start", SECONDS_PER_HOUR).alias("hours")
    return hourly_loads(readings).select(
        "building_id", hours, col("load_wh").alias("loads")
    )


def _hours_to_timestamps(df: DataFrame, *hour_columns: str) -> DataFrame:
    timestamps = {
        name: timestamp_seconds(col(name) * SECONDS_PER_HOUR) for name in hour_columns
    }
    return df.withColumns(timestamps)


def _find_segments(
    loads: np.ndarray, min_length: int, min_gain: float
) -> Iterator[tuple[int, int]]:
    """Yield the (start, stop) indices of each final segment, in time order."""
    stack = [(0, len(loads))]
    while stack:
        start, stop = stack.pop()
        if split := _find_change_point(loads[start:stop], min_length, min_gain):
            stack += [(start + split, stop), (start, start + split)]
        else:
            yield start, stop


def _find_change_point(
    loads: np.ndarray, min_length: int, min_gain: float
) -> int | None:
    n = len(loads)
    splits = np.arange(min_length, n - min_length + 1)
    if not len(splits):
        return None
    deviations = loads - loads.mean()
    gains = np.cumsum(deviations)[splits - 1] ** 2 * n / (splits * (n - splits))
    best = np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE))
    return (
        int(splits[best])
        if gains[best] > max(1.0, min_gain * (deviations @ deviations))
        else None
    )
