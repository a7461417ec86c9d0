"""Spark performance settings. Existing session values take precedence unless a setting is forced."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Return whether the session uses a local master."""
    return spark.sparkContext.master.startswith("local")


def get_recommended_settings(spark: SparkSession) -> dict[str, str]:
    """Return the defaults set permanently by `build_session` and temporarily by writes and streams."""
    settings = {
        # Unlike the default INT96, this type has statistics, so timestamp filters can skip pages.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Split skewed join partitions even if that adds a shuffle downstream.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # The JVM does not JIT-compile larger methods, which Spark generates for very wide tables.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    if runs_on_one_machine(spark):
        cores = str(spark.sparkContext.defaultParallelism)
        settings["spark.sql.shuffle.partitions"] = cores
        settings["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = cores
        settings["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = "8m"
    return settings


def build_session(
    app_name: str = "wattloom", settings: dict | None = None
) -> SparkSession:
    """Get or create a session that defaults to UTC and the recommended settings."""
    spark = (
        SparkSession.builder.appName(app_name).config(map=settings or {}).getOrCreate()
    )
    _apply_missing_settings(
        spark, {"spark.sql.session.timeZone": "UTC", **get_recommended_settings(spark)}
    )
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, extra: dict[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply the recommended and `extra` settings that the session has not set."""
    applied_keys = _apply_missing_settings(
        spark, get_recommended_settings(spark) | (extra or {})
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def forced_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _apply_missing_settings(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
