"""Queries that run a streaming job over a stored topic and return its output.

Jobs run exactly as they do from the CLI: the topic is parsed in bounded micro-batches and sorted
by arrival time where order matters, and the watermark closes windows as the backlog is processed.
"""

import uuid
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    length,
    lit,
    struct,
    substring_index,
    unix_micros,
    zeroifnull,
)

from wattloom.analytics.energy import percentile_limits
from wattloom.functions.times import (
    SECONDS_PER_DAY,
    EPOCH,
    SECONDS_PER_HOUR,
    timestamp_literal,
    period_index,
)
from wattloom.jobs.replay import publish_in_batches
from wattloom.operators.averages import DEFAULT_WINDOW, HOURLY, Windows
from wattloom.operators.catalog import attach_layout
from wattloom.operators.messages import parse_means
from wattloom.operators.reshape import unpivot_meters
from wattloom.operators.skew import TASK_BYTES, bounded_tasks
from wattloom.sources.dataset import Dataset
from wattloom.sources.history import BuildingHistory, estimate_bucket_count
from wattloom.sources.topics import read_published_messages
from wattloom.sources.views import register_tables
from wattloom.sources.workspace import materialize, new_workspace_path
from wattloom.streaming import event_time, ingest, monitors, serving
from wattloom.streaming.job import CATCH_UP, TO_THE_END, UNLIMITED, RunMode, StreamJob


def _create_stream_job(
    spark: SparkSession, data_dir: str, mode: RunMode = TO_THE_END
) -> tuple[StreamJob, str, str]:
    """Create a streaming job and return it with the readings topic path and the catalog path."""
    dataset = Dataset(spark, data_dir)
    job = StreamJob(spark, new_workspace_path(spark, "stream"), mode)
    return job, dataset.path("meter_messages"), dataset.path("building_layouts")


def _buckets(spark: SparkSession, data_dir: str) -> int:
    return estimate_bucket_count(
        Dataset(spark, data_dir).table("meter_messages"), least=2
    )


def ingest_meter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly sliding averages that the main job writes alongside history and topic."""
    job, topic, catalog = _create_stream_job(spark, data_dir)
    num_buckets = _buckets(spark, data_dir)
    averages = ingest.ingest_meter_stream(
        job, topic, catalog, HOURLY, buckets=num_buckets
    )
    job.run()
    return averages.read().drop("window_date")


def resume_meter_stream(
    spark: SparkSession, data_dir: str, stop_at: str = "2024-11-05 06:10:00"
) -> DataFrame:
    """Stop the main job at `stop_at`, restart it and return output row counts per building."""
    dataset = Dataset(spark, data_dir)
    job_dir = new_workspace_path(spark, "stream")
    topic = f"{job_dir}/readings_topic"
    catalog = dataset.path("building_layouts")
    messages = dataset.table("meter_messages")

    def run_ingest(mode: RunMode) -> StreamJob:
        job = StreamJob(spark, job_dir, mode)
        ingest.ingest_meter_stream(
            job, topic, catalog, HOURLY, buckets=_buckets(spark, data_dir)
        )
        job.run()
        return job

    is_after_stop = col("arrival_ts") >= timestamp_literal(stop_at)
    for batch_id in publish_in_batches(messages, topic, is_after_stop):
        if batch_id == 0:
            run_ingest(CATCH_UP)
    job = run_ingest(TO_THE_END)

    history = (
        BuildingHistory(spark, job.path("history"))
        .read()
        .select("building_id", "reading_ts")
    )
    averages = ingest.open_averages_table(job).read().select("building_id", "gen_avg")
    means = parse_means(read_published_messages(spark, job.path("means_topic"))).select(
        "building_id", "gen_mean"
    )
    return (
        history.unionByName(averages, allowMissingColumns=True)
        .unionByName(means, allowMissingColumns=True)
        .groupBy("building_id")
        .agg(
            count("reading_ts").alias("history_rows"),
            count("gen_avg").alias("average_rows"),
            count("gen_mean").alias("topic_messages"),
            zeroifnull(F.sum("gen_avg")).alias("gen_avg_sum"),
        )
    )


def stream_building_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into the building history and return one row per meter value."""
    job, topic, catalog = _create_stream_job(spark, data_dir)
    history = ingest.store_history(
        job, topic, catalog, buckets=_buckets(spark, data_dir)
    )
    job.run()
    return unpivot_meters(
        history.read().select("building_id", "reading_ts", "gen", "subs")
    )


def stream_layout_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the history stored for each meter when meters are added to layouts mid-stream."""
    job, topic, catalog = _create_stream_job(spark, data_dir)
    additions = Dataset(spark, data_dir).path("layout_additions")
    history = ingest.store_history(
        job, topic, catalog, additions, _buckets(spark, data_dir)
    )
    job.run()
    return (
        unpivot_meters(history.read())
        .groupBy("building_id", "meter", "meter_no")
        .agg(
            count("*").alias("n_readings"),
            F.min("reading_ts").alias("first_ts"),
            count("wh").alias("n_values"),
            F.sum("wh").alias("wh_sum"),
        )
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed messages with their rejection reason and payload size."""
    job, topic, catalog = _create_stream_job(spark, data_dir)
    quarantine = ingest.quarantine_messages(job, topic, catalog)
    job.run()
    payload_bytes = length("payload").alias("payload_bytes")
    return quarantine.read().select("message_id", "arrival_ts", "reason", payload_bytes)


def publish_mean_messages(
    spark: SparkSession, data_dir: str, size: int = DEFAULT_WINDOW
) -> DataFrame:
    """Publish windowed means to the means topic and return the parsed message fields."""
    job, topic, catalog = _create_stream_job(spark, data_dir)
    means_topic = ingest.publish_means(job, topic, catalog, Windows(size))
    job.run()
    start_text = substring_index(col("payload").cast("string"), ",", 1).alias(
        "window_start_text"
    )
    return parse_means(read_published_messages(spark, means_topic)).select(
        start_text, "building_id", "gen_mean"
    )


def load_mean_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the means topic into the averages table and return its rows."""
    job = StreamJob(spark, new_workspace_path(spark, "stream"), TO_THE_END)
    averages = ingest.load_mean_messages(
        job, Dataset(spark, data_dir).path("mean_messages")
    )
    job.run()
    return averages.read().drop("window_date")


def serve_current_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest mean for each building from the means topic."""
    job = StreamJob(spark, new_workspace_path(spark, "stream"), TO_THE_END)
    latest_means = serving.serve_current_average(
        job, Dataset(spark, data_dir).path("mean_messages")
    )
    job.run()
    return latest_means.read().drop("message_id")


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and main-meter values per building in hourly sliding arrival-time windows."""
    job, topic, catalog = _create_stream_job(spark, data_dir)
    counts = monitors.window_counts(job, topic, catalog, HOURLY)
    job.run()
    return counts.read()


def stream_event_time_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly sliding means by event time, including all late-arriving messages."""
    job, topic, catalog = _create_stream_job(spark, data_dir)
    means = serving.event_time_mean(job, topic, catalog, HOURLY)
    job.run()
    return means.read().drop("gen_sum", "window_date")


def stream_closed_windows(
    spark: SparkSession, data_dir: str, delay: int = 0
) -> DataFrame:
    """Return the hourly sliding means finalized by a job that consumes the topic once a day."""
    dataset = Dataset(spark, data_dir)
    job = StreamJob(
        spark,
        new_workspace_path(spark, "stream"),
        RunMode(batch_bytes=UNLIMITED, delay=delay),
    )
    topic = job.path("readings_topic")
    daily_batches = publish_in_batches(
        dataset.table("meter_messages"),
        topic,
        period_index("arrival_ts", SECONDS_PER_DAY),
    )
    closed_windows = event_time.stream_closed_window_means(
        job, topic, dataset.path("building_layouts"), HOURLY
    )
    for _ in daily_batches:
        job.run()
    return closed_windows.read()


def stream_tumbling_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute early, on-time, late and final means per building and one-hour tumbling window."""
    job, topic, catalog = _create_stream_job(spark, data_dir)
    panes = event_time.tumbling_panes(job, topic, catalog)
    job.run()
    return panes.read()


def upsert_meter_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each meter's hourly averages into the serving table and return its rows."""
    job, topic, catalog = _create_stream_job(spark, data_dir)
    averages = serving.upsert_meter_averages(job, topic, catalog)
    job.run()
    return averages.read().drop("wh_sum", "window_hour")


def stream_deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by building and timestamp, keeping the first message to arrive."""
    job, topic, catalog = _create_stream_job(spark, data_dir)
    deduped = serving.deduplicate_readings(job, topic, catalog)
    job.run()
    return deduped.read().select(
        "building_id", "reading_ts", "message_id", "arrival_ts", "gen"
    )


def stream_silent_buildings(
    spark: SparkSession, data_dir: str, gap: int = monitors.DEFAULT_SILENCE_SECONDS
) -> DataFrame:
    """Detect periods in which a building sent no readings for more than `gap` seconds."""
    job, topic, catalog = _create_stream_job(spark, data_dir)
    silence_log = monitors.detect_silent_buildings(job, topic, catalog, gap)
    job.run()
    return monitors.silences(silence_log.read())


def stream_overload_alerts(
    spark: SparkSession, data_dir: str, percent: int = 99
) -> DataFrame:
    """Find hourly sliding means above the given percentile of the building's stored history."""
    job, topic, catalog = _create_stream_job(spark, data_dir)
    thresholds = percentile_limits(
        Dataset(spark, data_dir).tagged("meter_readings"), percent
    )
    alerts = monitors.detect_overloads(job, topic, catalog, thresholds, HOURLY)
    job.run()
    return alerts.read()


def stream_load_with_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the meter and climate streams into hourly load and temperature per building."""
    job, topic, catalog = _create_stream_job(spark, data_dir)
    climate_path = Dataset(spark, data_dir).path("climate_samples")
    hourly_stats = serving.load_with_temperature(job, topic, catalog, climate_path)
    job.run()
    hours_with_load = hourly_stats.read().filter("n_values > 0")
    return hours_with_load.select(
        "window_start",
        "building_id",
        "n_values",
        "gen_mean",
        "n_samples",
        "temperature_mean",
    )


def ingest_changing_catalog(
    spark: SparkSession, data_dir: str, write_rows: int = 0
) -> DataFrame:
    """Summarize the main job's output per building and date when meters are added mid-stream."""
    dataset, (job, topic, catalog) = Dataset(spark, data_dir), _create_stream_job(
        spark, data_dir
    )
    averages = ingest.ingest_meter_stream(
        job,
        topic,
        catalog,
        HOURLY,
        buckets=_buckets(spark, data_dir),
        additions=dataset.path("layout_additions"),
        write_rows=write_rows,
    )
    job.run()
    history = attach_layout(
        BuildingHistory(spark, job.path("history")).read(), dataset.layouts()
    )
    readings = history.selectExpr(
        "building_id",
        "reading_date AS stored_date",
        "size(array_compact(slice(subs.wh, size(meters), size(subs)))) AS n_added",
    )
    daily_stats = (
        averages.read()
        .selectExpr("building_id", "window_date AS stored_date", "gen_avg")
        .unionByName(readings, allowMissingColumns=True)
        .groupBy("building_id", "stored_date")
        .agg(
            count("n_added").alias("n_readings"),
            zeroifnull(F.sum("n_added")).alias("n_added_values"),
            count("gen_avg").alias("n_averages"),
            zeroifnull(F.sum("gen_avg")).alias("gen_avg_sum"),
        )
    )
    with bounded_tasks(daily_stats):
        return materialize(daily_stats, "stored-days")


def flush_idle_topic(
    spark: SparkSession,
    data_dir: str,
    until: str = "2024-11-06 18:20:00",
    gap: int = SECONDS_PER_HOUR // 2,
) -> DataFrame:
    """Return the means, on-time panes and open silence alerts emitted by `until` on an idle topic."""
    clock_expr = unix_micros(greatest(F.max("arrival_ts"), timestamp_literal(until)))
    clock_micros = (
        Dataset(spark, data_dir).table("meter_messages").agg(clock_expr).first()[0]
    )
    mode = RunMode(delay=0, clock=EPOCH + timedelta(microseconds=clock_micros))
    job, topic, catalog = _create_stream_job(spark, data_dir, mode)
    means_topic = ingest.publish_means(job, topic, catalog, HOURLY)
    panes = event_time.tumbling_panes(job, topic, catalog)
    silence_log = monitors.detect_silent_buildings(job, topic, catalog, gap)
    job.run()

    means = parse_means(read_published_messages(spark, means_topic)).withColumn(
        "kind", lit("average")
    )
    on_time_panes = (
        panes.read().withColumnRenamed("timing", "kind").filter("kind = 'on_time'")
    )
    silent_buildings = monitors.silences(silence_log.read()).filter(
        "resumed_at IS NULL"
    )
    columns = ["kind", "building_id", "window_start AS start_ts", "gen_mean"]
    return (
        means.selectExpr(*columns)
        .union(on_time_panes.selectExpr(*columns))
        .union(
            silent_buildings.selectExpr(
                "'silent'", "building_id", "silent_from", "double(NULL)"
            )
        )
    )


def register_analyst_tables(
    spark: SparkSession, data_dir: str, buildings: str = "1,2,3,4,5,6,7,8"
) -> DataFrame:
    """Register the history, averages and per-building SQL views and profile their value columns."""
    job, topic, catalog = _create_stream_job(spark, data_dir)
    num_buckets = _buckets(spark, data_dir)
    prefix = f"meters_{uuid.uuid4().hex}_"
    averages = ingest.ingest_meter_stream(
        job, topic, catalog, HOURLY, buckets=num_buckets
    )
    job.run()
    history = BuildingHistory(spark, job.path("history"))
    layouts = Dataset(spark, data_dir).layouts()
    view_names = register_tables(
        history, averages, layouts, map(int, buildings.split(",")), prefix
    )
    unpivoted_views = [
        _unpivot_numeric_columns(name, spark.sql(f"SELECT * FROM `{prefix}{name}`"))
        for name in view_names
    ]
    for name in view_names:
        spark.catalog.dropTempView(f"{prefix}{name}")
    profile = (
        reduce(lambda left, right: left.union(right), unpivoted_views)
        .groupBy("table_name", "building_id", "column_name", "column_no", "column_type")
        .agg(
            count("*").alias("n_rows"),
            count("value").alias("n_values"),
            F.sum("value").alias("total"),
        )
    )
    with bounded_tasks(profile, TASK_BYTES):
        return materialize(profile, "table-profile")


def _unpivot_numeric_columns(table_name: str, table: DataFrame) -> DataFrame:
    """Unpivot the double and bigint columns, except `building_id`, into one row per value."""
    column_structs = [
        struct(
            lit(name).alias("column_name"),
            lit(index).alias("column_no"),
            lit(data_type).alias("column_type"),
            col(name).cast("double").alias("value"),
        )
        for index, (name, data_type) in enumerate(table.dtypes)
        if data_type in ("double", "bigint") and name != "building_id"
    ]
    table_name_col = lit(table_name).alias("table_name")
    return table.select(table_name_col, "building_id", inline(array(column_structs)))


def serve_total_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the load of all buildings per window, using the latest revisions on the means topic."""
    job = StreamJob(spark, new_workspace_path(spark, "stream"), TO_THE_END)
    total_load = serving.serve_total_load(
        job, Dataset(spark, data_dir).path("mean_messages")
    )
    job.run()
    return total_load.read().drop("window_date")
