"""Reports comparing arrival time and reading time, for choosing a time base and watermark delay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, posexplode, when

from wattloom.functions.times import MICROS_PER_SECOND, SECONDS_PER_WEEK, micros_between
from wattloom.functions.values import round_half_up
from wattloom.operators.averages import (
    Windows,
    aggregate_by_building,
    valid_main_meter_readings,
)
from wattloom.operators.skew import (
    is_percentile_rank,
    with_row_number,
    with_running_aggregates,
    tiebreaker,
)
from wattloom.sources.workspace import materialize


def arrival_lag_profile(
    readings: DataFrame, max_lag: int = SECONDS_PER_WEEK
) -> DataFrame:
    """Compute exact arrival lag percentiles and out-of-order reading counts per building.

    A reading is out of order if one with a later reading time arrived strictly before it. A lag
    over `max_lag` seconds, in either direction, is counted as a clock fault and otherwise ignored.
    """
    with_lag = readings.filter("arrival_ts IS NOT NULL").select(
        "building_id",
        "reading_ts",
        "arrival_ts",
        micros_between("reading_ts", "arrival_ts").alias("lag"),
        tiebreaker(readings, "reading_ts").alias("copy"),
    )
    with_lag = with_lag.withColumn(
        "is_timed", F.abs("lag") <= max_lag * MICROS_PER_SECOND
    )
    group_keys = ["building_id", "is_timed"]
    is_valid_lag = col("is_timed")

    # Break ties by reading time so simultaneous arrivals don't mark each other as out of order.
    sort_keys = ["arrival_ts", "reading_ts", "copy"]
    with_max_ts = with_running_aggregates(
        with_lag, group_keys, sort_keys, maxima={"newest": col("reading_ts")}
    )
    lateness = (
        when(is_valid_lag, micros_between("reading_ts", "newest"))
        .otherwise(0)
        .alias("behind")
    )
    lags = materialize(with_max_ts.select(*group_keys, "lag", "copy", lateness), "lags")

    def lag_percentile(percent: int) -> Column:
        is_target_rank = is_valid_lag & is_percentile_rank(percent, "n_rows")
        return F.max(when(is_target_rank, col("lag"))).alias(f"lag_p{percent}_us")

    return (
        with_row_number(lags, group_keys, ["lag", "copy"], "n_rows")
        .groupBy("building_id")
        .agg(
            count_if(~is_valid_lag).alias("n_clock_faults"),
            count_if(is_valid_lag).alias("n_timed"),
            lag_percentile(50),
            lag_percentile(99),
            count_if(col("behind") > 0).alias("n_behind"),
            F.max("behind").alias("max_behind_us"),
        )
    )


def compare_time_bases(readings: DataFrame, windows: Windows) -> DataFrame:
    """Return the windows whose rounded average differs between arrival time and reading time."""
    values = valid_main_meter_readings(readings.filter("arrival_ts IS NOT NULL"))
    time_bases = posexplode(array("arrival_ts", "reading_ts")).alias("base", "time")

    def count_and_average(base_idx: int, name: str) -> tuple[Column, Column]:
        gen = when(col("base") == base_idx, col("gen"))
        return count(gen).alias(f"n_by_{name}"), round_half_up(avg(gen)).alias(
            f"avg_by_{name}"
        )

    return aggregate_by_building(
        values.select("building_id", "gen", time_bases),
        windows.over("time"),
        *count_and_average(0, "arrival"),
        *count_and_average(1, "reading"),
    ).filter("avg_by_arrival IS DISTINCT FROM avg_by_reading")
