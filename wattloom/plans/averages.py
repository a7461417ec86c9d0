"""Batch queries for windowed averages."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.times import SECONDS_PER_HOUR, SECONDS_PER_SLOT
from wattloom.jobs.averages import backfill_averages
from wattloom.operators.averages import HOURLY, Windows, stamp_emit_time, windowed_mean
from wattloom.operators.messages import valid_means
from wattloom.sources.dataset import Dataset
from wattloom.sources.workspace import new_workspace_path


def sliding_average_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hourly sliding averages over the full history, in each rounding mode."""
    readings = Dataset(spark, data_dir).readings()
    averages = backfill_averages(
        readings, new_workspace_path(spark, "averages"), HOURLY
    )
    return averages.read().drop("window_date")


def hopping_mean(
    spark: SparkSession,
    data_dir: str,
    size: int = SECONDS_PER_HOUR,
    period: int = SECONDS_PER_SLOT,
    offset: int = 0,
) -> DataFrame:
    """Compute main-meter means over windows of `size` seconds that start every `period` seconds."""
    windows = Windows(size, period, offset)
    means = windowed_mean(Dataset(spark, data_dir).readings(), windows)
    window_end = windows.end().alias("window_end")
    return means.select(
        "window_start", "building_id", window_end, "n_values", "gen_mean"
    )


def stamp_means_with_emit_time(
    spark: SparkSession, data_dir: str, at: str | None = "2024-11-07 00:00:00"
) -> DataFrame:
    """Truncate the values in the means topic and add emit time `at` (the current time if None)."""
    means = valid_means(Dataset(spark, data_dir).messages("mean_messages"))
    return stamp_emit_time(means, at)
