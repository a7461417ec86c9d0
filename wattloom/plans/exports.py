"""Queries over wide-format export and archive files."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.analytics import quality
from wattloom.jobs import exports as jobs
from wattloom.jobs.replay import ARCHIVE_MESSAGES_SCHEMA, replay_archives
from wattloom.operators import wide
from wattloom.operators.averages import HOURLY
from wattloom.operators.reshape import unpivot_meters
from wattloom.sources import schemas
from wattloom.sources.dataset import Dataset
from wattloom.sources.history import BuildingHistory, estimate_bucket_count
from wattloom.sources.tables import Table
from wattloom.sources.topics import read_published_messages
from wattloom.sources.workspace import new_workspace_path


def validate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header validity, errors by type, duplicate timestamps and time range per export."""
    report = quality.validate_exports(Dataset(spark, data_dir).exports())
    return report.withColumnRenamed("file_id", "export_id")


def prepare_export_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the exports to sorted gzip archives and return the archive lines."""
    exports = Dataset(spark, data_dir).exports()
    archives = jobs.prepare_archives(exports, new_workspace_path(spark, "archives"))
    return archives.lines().withColumnRenamed("file_id", "export_id")


def load_export_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch load the exports into the history table and return the stored meter values."""
    exports = Dataset(spark, data_dir).exports()
    work_dir = new_workspace_path(spark, "export-load")
    history = BuildingHistory(
        spark, f"{work_dir}/history", estimate_bucket_count(exports)
    )
    quarantine = Table(spark, f"{work_dir}/quarantine", schemas.REJECTED_LINES)
    jobs.load_exports(exports, history, quarantine)
    meter_values = unpivot_meters(history.read())
    return meter_values.select(
        "export_id", "line_no", "building_id", "meter", "reading_ts", "wh"
    )


def export_to_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive, publish and stream the exports, then return the hourly sliding-window averages."""
    exports = Dataset(spark, data_dir).exports()
    averages = jobs.export_to_averages(
        exports, new_workspace_path(spark, "export-chain"), HOURLY
    )
    return averages.read().drop("window_date")


def split_archive_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the archives into meter values, mapping each to a building by column position."""
    readings = wide.split_by_building(
        wide.normalize_archive(Dataset(spark, data_dir).archives())
    )
    return unpivot_meters(readings).selectExpr(
        "file_id AS archive_id",
        "line_no",
        "building_id",
        "meter_no",
        "meter",
        "reading_ts",
        "wh",
    )


def replay_archive_to_topic(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-01-01 00:00:00",
    step: int = 60,
) -> DataFrame:
    """Replay the archives to a topic and return the published messages.

    Timestamps are rebased to `start`, with `step` seconds per 15-minute slot.
    """
    lines = wide.normalize_archive(Dataset(spark, data_dir).archives())
    work_dir = new_workspace_path(spark, "replay")
    quarantine = Table(spark, f"{work_dir}/quarantine", schemas.REJECTED_LINES)
    replay_archives(lines, f"{work_dir}/topic", quarantine, start, step)
    return read_published_messages(
        spark, f"{work_dir}/topic", ARCHIVE_MESSAGES_SCHEMA
    ).selectExpr(
        "file_id AS archive_id", "line_no", "building_id", "string(payload) AS payload"
    )
