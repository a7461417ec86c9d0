"""Queries that fit a model to the stored history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattloom.models import (
    baseline,
    circuits,
    days,
    forecast,
    heating,
    imputation,
    peers,
    series,
)
from wattloom.sources.dataset import Dataset
from wattloom.sources.tables import Table
from wattloom.sources.workspace import new_workspace_path


def clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each building's baseline load and spread, removing outliers by sigma clipping."""
    return baseline.sigma_clipped_baseline(Dataset(spark, data_dir).readings())


def smoothed_load_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed level and expected load per building and hour."""
    return series.smoothed_load_level(Dataset(spark, data_dir).readings())


def level_shift_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each building's consumption at sustained level shifts (change points)."""
    return series.level_shift_segments(Dataset(spark, data_dir).readings())


def cluster_day_shapes(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Group building-days into at most `k` clusters by load shape."""
    shapes = Table(
        spark, new_workspace_path(spark, "cluster-shapes"), days.CLUSTER_SHAPES_SCHEMA
    )
    return days.cluster_day_shapes(Dataset(spark, data_dir).readings(), shapes, k)


def score_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building-day's anomaly score relative to the load shapes common to all days."""
    return days.score_unusual_days(Dataset(spark, data_dir).readings())


def approx_peer_buildings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each building's `k` approximate nearest neighbors by daily load shape."""
    return peers.find_nearest_peers(
        peers.daily_profiles(Dataset(spark, data_dir).readings()), k
    )


def forecast_day_ahead(
    spark: SparkSession, data_dir: str, day: str = "2024-11-03"
) -> DataFrame:
    """Forecast each building's hourly load on `day` from earlier readings."""
    readings = Dataset(spark, data_dir).readings()
    return forecast.forecast_day_ahead(readings, date.fromisoformat(day))


def temperature_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each building's non-heating base load and load increase per heating degree."""
    dataset = Dataset(spark, data_dir)
    return heating.temperature_response(
        dataset.readings(), dataset.table("climate_samples")
    )


def impute_main_meter(
    spark: SparkSession, data_dir: str, held_out: str = "2024-11-03"
) -> DataFrame:
    """Impute missing main-meter values and predict those on the `held_out` date for evaluation."""
    readings = Dataset(spark, data_dir).readings()
    return imputation.impute_main_meter(readings, date.fromisoformat(held_out))


def unify_submeter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sub-meter a label that is consistent across buildings."""
    dataset = Dataset(spark, data_dir)
    return circuits.unify_submeter_labels(dataset.readings(), dataset.layouts())


def disaggregate_main_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the load breakdown by circuit type for each building without sub-meters."""
    dataset = Dataset(spark, data_dir)
    return circuits.disaggregate_main_meter(dataset.readings(), dataset.layouts())
