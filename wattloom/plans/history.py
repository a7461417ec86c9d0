"""Queries that store, reshape and republish the reading history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, when, zeroifnull

from wattloom.functions.times import SLOTS_PER_DAY
from wattloom.functions.values import (
    MAIN_METER,
    array_sum,
    finite_or_null,
    finite_values,
)
from wattloom.jobs import storage
from wattloom.jobs.replay import HISTORY_MESSAGES_SCHEMA, republish_history
from wattloom.operators.history import retime_readings
from wattloom.operators.messages import filter_by_building, valid_readings
from wattloom.operators.reshape import select_meter_columns
from wattloom.sources import schemas
from wattloom.sources.dataset import Dataset
from wattloom.sources.history import read_range
from wattloom.sources.line_files import read_text_lines
from wattloom.sources.tables import Table
from wattloom.sources.topics import read_published_messages
from wattloom.sources.workspace import new_workspace_path


def route_history_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the history to per-building storage in one pass and summarize each building's rows."""
    readings = Dataset(spark, data_dir).readings()
    history = storage.route_by_building(readings, new_workspace_path(spark, "history"))
    n_sub_values = array_size(finite_values("subs.wh"))
    return (
        history.read()
        .groupBy("building_id")
        .agg(
            count("*").alias("n_readings"),
            F.min("reading_ts").alias("first_ts"),
            F.max("reading_ts").alias("last_ts"),
            F.sum(finite_or_null("gen")).alias("gen_sum"),
            F.sum(n_sub_values).alias("n_sub_values"),
        )
    )


def write_building_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each building's history to a CSV table and return its header and row count."""
    data = Dataset(spark, data_dir)
    readings = data.tagged("meter_readings")
    work_dir = new_workspace_path(spark, "building-tables")
    lines = read_text_lines(
        spark, storage.write_building_tables(readings, data.layouts(), work_dir)
    )
    # max() on a string column forces a sort-based aggregate, so pre-aggregate to shrink its input.
    header = when(col("line_no") == 1, col("line_text")).alias("header")
    counts = lines.groupBy("file_id", header).agg(
        count_if(col("line_no") > 1).alias("n_rows")
    )
    return counts.groupBy(col("file_id").alias("building_id")).agg(
        F.max("header").alias("header"), F.sum("n_rows").alias("n_rows")
    )


def partition_history_by_date(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-10-27 06:00:00",
    end: str = "2024-10-29 18:00:00",
) -> DataFrame:
    """Write the full history partitioned by date and return the readings in `[start, end)`."""
    readings = Dataset(spark, data_dir).readings()
    history = storage.partition_by_date(readings, new_workspace_path(spark, "history"))
    return read_range(history, start, end).select(
        "reading_date",
        "building_id",
        "reading_ts",
        "arrival_ts",
        finite_or_null("gen").alias("gen"),
        zeroifnull(array_size("subs")).alias("n_subs"),
    )


def write_bounded_batches(
    spark: SparkSession, data_dir: str, batch_rows: int = SLOTS_PER_DAY
) -> DataFrame:
    """Write each building's history in batches and return each batch's size and time range."""
    readings = Dataset(spark, data_dir).tagged("meter_readings")
    sink = storage.write_bounded_batches(
        readings, new_workspace_path(spark, "batches"), batch_rows
    )
    return (
        sink.read()
        .groupBy("building_id", "batch_no")
        .agg(
            count("*").cast("int").alias("n_rows"),
            F.min("reading_ts").alias("first_ts"),
            F.max("reading_ts").alias("last_ts"),
        )
    )


def unified_history(
    spark: SparkSession, data_dir: str, sub_meters_shown: int = 14
) -> DataFrame:
    """Write the topic to a wide table and return the common meters and a count of other values."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_workspace_path(spark, "unified")
    rejects = Table(spark, f"{work_dir}/rejects", schemas.REJECTED_MESSAGES)
    messages = dataset.messages()
    wide_df = storage.write_unified(
        messages, dataset.layouts(), f"{work_dir}/history", rejects
    ).read()

    meters = wide_df.columns[2:]
    selected = [MAIN_METER, *(f"Sub_{n}" for n in range(1, sub_meters_shown + 1))]
    other_cols_sql = ", ".join(
        f"`{meter}`" for meter in meters if meter not in selected
    )
    return wide_df.selectExpr(
        "reading_ts",
        "building_id",
        *(
            f"{meter if meter in meters else 'double(NULL)'} AS {meter.lower()}"
            for meter in selected
        ),
        f"size(array_compact(array({other_cols_sql}))) AS n_other_values",
    )


def sparse_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each finite meter and climate value to a sparse cell table and read it back."""
    dataset = Dataset(spark, data_dir)
    samples = dataset.table("climate_samples")
    cells = storage.write_sparse(
        dataset.readings(), samples, new_workspace_path(spark, "cells")
    )
    return cells.read().drop("cell_date")


def extract_building_history(
    spark: SparkSession,
    data_dir: str,
    building_id: int = 1,
    meters: str = "Gen,Sub_12,Sub_2,Sub_5,Sub_7",
) -> DataFrame:
    """Extract one building's readings from the topic, with one column per requested meter."""
    dataset = Dataset(spark, data_dir)
    messages = filter_by_building(dataset.messages(), building_id)
    layout = dataset.layouts().filter(col("building_id") == building_id).limit(1)
    building_readings = select_meter_columns(
        valid_readings(messages, layout), meters.split(",")
    )
    return building_readings.toDF(*(name.lower() for name in building_readings.columns))


def encode_history_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored history to a topic and return the serialized messages."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_workspace_path(spark, "republish")
    quarantine = Table(spark, f"{work_dir}/without_layout", schemas.READINGS)
    republish_history(
        dataset.readings(), dataset.layouts(), f"{work_dir}/topic", quarantine
    )
    messages = read_published_messages(
        spark, f"{work_dir}/topic", HISTORY_MESSAGES_SCHEMA
    )
    return messages.select("building_id", "reading_ts", col("payload").cast("string"))


def retime_history(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-01-01 00:00:00",
    step: int = 60,
) -> DataFrame:
    """Rebase timestamps to `start` at `step` seconds per 15 minutes, scaling energy to match."""
    retimed = retime_readings(
        Dataset(spark, data_dir).readings(), start, step, scale_values=True
    )
    return retimed.select(
        "building_id",
        "reading_ts",
        "new_ts",
        finite_or_null("gen").alias("gen_scaled"),
        array_sum(finite_values("subs.wh")).alias("sub_total_scaled"),
    )
