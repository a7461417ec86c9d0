"""Queries that run a maintenance job on a stored copy of the history and return the result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_size, col, count, isnull, when

from wattloom.analytics.quality import repeated_readings
from wattloom.functions.times import timestamp_literal
from wattloom.functions.values import array_sum, finite_or_null
from wattloom.jobs import maintenance as jobs
from wattloom.jobs.retention import TieredHistory
from wattloom.jobs.storage import partition_by_date
from wattloom.operators.messages import parse_readings
from wattloom.operators.reshape import unpivot_meters
from wattloom.sources import schemas
from wattloom.sources.dataset import Dataset
from wattloom.sources.history import BuildingHistory, open_history_by_date
from wattloom.sources.tables import Table
from wattloom.sources.workspace import new_workspace_path


def merge_messages_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert topic messages into the history and return each reading with its `origin`."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_workspace_path(spark, "merge")
    history = open_history_by_date(spark, f"{work_dir}/history")
    rejects = Table(spark, f"{work_dir}/rejects", schemas.REJECTED_MESSAGES)
    jobs.upsert_readings(history, dataset.readings())
    jobs.merge_messages(history, dataset.messages(), dataset.layouts(), rejects)
    origin = when(isnull("message_id"), "history").otherwise("message").alias("origin")
    return history.read().select(
        "building_id",
        "reading_ts",
        "arrival_ts",
        finite_or_null("gen").alias("gen"),
        origin,
    )


def backfill_history_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing readings from the exports and return the inserted rows."""
    dataset = Dataset(spark, data_dir)
    history = partition_by_date(
        dataset.readings(), new_workspace_path(spark, "history")
    )
    jobs.backfill_from_exports(history, dataset.exports())
    inserted = history.read().filter("export_id IS NOT NULL")
    return inserted.select(
        "building_id",
        "reading_ts",
        "export_id",
        "gen",
        array_size(array_compact("subs.wh")).alias("n_sub_values"),
        array_sum("subs.wh").alias("sub_total"),
    )


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history and report before/after row counts and conflicts per building and day."""
    readings = Dataset(spark, data_dir).readings()
    compacted = open_history_by_date(spark, new_workspace_path(spark, "history"))
    jobs.compact_history(compacted, source=readings)

    keys = ["building_id", "reading_date"]
    compacted_stats = (
        compacted.read()
        .groupBy(*keys)
        .agg(
            count("*").alias("rows_after"),
            F.sum(finite_or_null("gen")).alias("gen_sum"),
        )
    )
    report = repeated_readings(readings).join(compacted_stats, keys)
    return report.selectExpr(
        *keys, "n_rows AS rows_before", "rows_after", "n_conflicts", "gen_sum"
    )


def reprocess_unknown_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined messages with layouts from export headers; return recovered values."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_workspace_path(spark, "reprocess")
    rejects = Table(spark, f"{work_dir}/rejects", schemas.REJECTED_MESSAGES)
    history = BuildingHistory(spark, f"{work_dir}/history")
    jobs.quarantine_new_rejects(
        rejects, parse_readings(dataset.messages(), dataset.layouts())
    )
    jobs.reprocess_unknown_buildings(
        rejects, history, dataset.layouts(), dataset.exports()
    )
    recovered = unpivot_meters(history.read())
    return recovered.select(
        "message_id", "meter", "building_id", "reading_ts", "wh", "export_id"
    )


def refresh_daily_energy(
    spark: SparkSession, data_dir: str, built_at: str = "2024-11-02 12:10:00"
) -> DataFrame:
    """Build daily energy as of `built_at`, then refresh it incrementally with new arrivals."""
    readings = Dataset(spark, data_dir).readings()
    is_new = col("arrival_ts") >= timestamp_literal(built_at)
    initial_readings = readings.filter(isnull("arrival_ts") | ~is_new)
    daily_table = jobs.daily_energy_table(
        spark, new_workspace_path(spark, "daily-energy")
    )
    jobs.build_daily_energy(daily_table, initial_readings)
    jobs.refresh_daily_energy(daily_table, initial_readings, readings.filter(is_new))
    return daily_table.read().select(
        "building_id", "reading_date", "n_slots", "energy_wh", "refreshed"
    )


def roll_up_old_history(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-10-28"
) -> DataFrame:
    """Roll up readings before `cutoff` into hourly summaries and return daily totals per meter."""
    work_dir = new_workspace_path(spark, "roll-up")
    history = partition_by_date(
        Dataset(spark, data_dir).readings(), f"{work_dir}/history"
    )
    tiered_history = TieredHistory(history, f"{work_dir}/summaries")
    tiered_history.retire_before(date.fromisoformat(cutoff))
    return tiered_history.daily_totals()
