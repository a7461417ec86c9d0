"""Main-meter averages per building and time window."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, current_timestamp

from wattloom.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    add_micros,
    timestamp_literal,
)
from wattloom.functions.values import (
    VALUE_LIMIT,
    is_finite,
    get_rounding_rule,
    truncate,
)

DEFAULT_WINDOW = 300


@dataclass(frozen=True)
class Windows:
    """Half-open windows of `size` seconds, sliding by `period`, from `offset` past the epoch.

    The default period is half the size, which puts every timestamp in exactly two windows.
    """

    size: float = DEFAULT_WINDOW
    period: float | None = None
    offset: float = 0

    def __post_init__(self):
        if not 0 < self.period_micros <= self.size_micros:
            raise ValueError(
                f"the period must be positive and at most the size: {self}"
            )

    @property
    def size_micros(self) -> int:
        """The window duration in microseconds."""
        return round(self.size * MICROS_PER_SECOND)

    @property
    def period_micros(self) -> int:
        """The slide interval in microseconds."""
        return round(
            (self.size / 2 if self.period is None else self.period) * MICROS_PER_SECOND
        )

    def over(self, time_column: str) -> Column:
        """Return a grouping column that assigns each row to every window containing its time."""
        offset = round(self.offset * MICROS_PER_SECOND) % self.period_micros
        durations = (self.size_micros, self.period_micros, offset)
        return F.window(
            time_column, *(f"{micros} microseconds" for micros in durations)
        )

    def end(self) -> Column:
        """Return the end of the window that begins at `window_start`."""
        return add_micros("window_start", self.size_micros)

    def whole_periods(self, seconds: int) -> int:
        """Round `seconds` down to a multiple of the period and return it in microseconds."""
        return seconds * MICROS_PER_SECOND // self.period_micros * self.period_micros


HOURLY = Windows(SECONDS_PER_HOUR)


def valid_main_meter_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a valid main-meter value and truncate `gen` to whole watt-hours."""
    return readings.filter(is_finite("gen", VALUE_LIMIT)).withColumn(
        "gen", truncate("gen")
    )


def with_window_start(df: DataFrame) -> DataFrame:
    """Replace the `window` struct with a `window_start` column."""
    other_columns = [name for name in df.columns if name != "window"]
    return df.select(col("window.start").alias("window_start"), *other_columns)


def aggregate_by_building(
    df: DataFrame, window: Column | None, *aggregates: Column
) -> DataFrame:
    """Aggregate per building, and per window if one is given.

    With partial aggregation, even a high-volume building shuffles one row per task and window.
    """
    if window is None:
        return df.groupBy("building_id").agg(*aggregates)
    if df.isStreaming:
        return with_window_start(df.groupBy(window, "building_id").agg(*aggregates))
    # Only watermarking needs the full window struct as the key. The start alone hashes faster.
    windowed = with_window_start(df.withColumn("window", window))
    return windowed.groupBy("window_start", "building_id").agg(*aggregates)


def mean_by_building(readings: DataFrame, window: Column | None = None) -> DataFrame:
    """Compute `n_values` and the unweighted `gen_mean` of `gen`. Duplicate rows are included."""
    return aggregate_by_building(
        readings, window, count("gen").alias("n_values"), avg("gen").alias("gen_mean")
    )


def count_by_building(readings: DataFrame, window: Column | None = None) -> DataFrame:
    """Count all readings (`n_messages`) and those with a main-meter value (`n_values`)."""
    return aggregate_by_building(
        readings, window, count("*").alias("n_messages"), count("gen").alias("n_values")
    )


def windowed_mean(
    readings: DataFrame, windows: Windows = Windows(), time_column: str = "reading_ts"
) -> DataFrame:
    """Average truncated main-meter values per building and window. Empty windows are omitted."""
    return mean_by_building(
        valid_main_meter_readings(readings), windows.over(time_column)
    )


def average_rows(means: DataFrame, rounding: str = "half_up") -> DataFrame:
    """Build rows for the averages table, rounding `gen_mean` to the integer `gen_avg`."""
    gen_avg = get_rounding_rule(rounding)("gen_mean").alias("gen_avg")
    return means.select("window_start", "building_id", gen_avg)


def stamp_emit_time(
    means: DataFrame, emit_time: datetime | str | None = None
) -> DataFrame:
    """Truncate means and set `emit_ts` to `emit_time`, defaulting to the current timestamp."""
    emit_ts = (
        timestamp_literal(emit_time) if emit_time else current_timestamp()
    ).alias("emit_ts")
    return means.select(emit_ts, "building_id", truncate("gen_mean").alias("gen_avg"))
