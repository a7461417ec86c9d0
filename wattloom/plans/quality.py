"""Data quality and timeliness queries over the stored reading history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattloom.analytics import quality, timing
from wattloom.operators.averages import HOURLY
from wattloom.operators.messages import valid_readings
from wattloom.sources.dataset import Dataset


def daily_completeness(
    spark: SparkSession,
    data_dir: str,
    first: str = "2024-10-21",
    last: str = "2024-11-03",
) -> DataFrame:
    """Count populated 15-minute slots per building and day, including empty days in the range."""
    dataset = Dataset(spark, data_dir)
    date_range = date.fromisoformat(first), date.fromisoformat(last)
    return quality.daily_completeness(
        dataset.readings(), dataset.layouts(), *date_range
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a building has no main-meter values."""
    return quality.reading_gaps(Dataset(spark, data_dir).readings())


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample main-meter readings to 15 minutes and interpolate gaps of up to two hours."""
    return quality.fill_short_gaps(Dataset(spark, data_dir).readings())


def stuck_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs in which a main meter reports the same value for at least two hours."""
    return quality.stuck_meter_runs(Dataset(spark, data_dir).readings())


def submeter_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with a reading whose sub-meter total exceeds the building's main-meter value."""
    return quality.submeter_balance(Dataset(spark, data_dir).readings())


def reconcile_topic_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching, missing and mismatched readings per day between the history and the topic."""
    dataset = Dataset(spark, data_dir)
    topic_readings = valid_readings(dataset.messages(), dataset.layouts())
    return quality.reconcile(dataset.readings(), topic_readings)


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival lag and out-of-order statistics for each building's readings."""
    return timing.arrival_lag_profile(Dataset(spark, data_dir).tagged("meter_readings"))


def compare_time_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly sliding averages that differ between arrival time and event time."""
    return timing.compare_time_bases(Dataset(spark, data_dir).readings(), HOURLY)
