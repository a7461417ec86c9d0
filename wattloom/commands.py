"""CLI entry points for the jobs. Each command takes only paths and scalar values."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattloom.analytics.energy import percentile_limits
from wattloom.functions.times import SECONDS_PER_SLOT, timestamp_literal
from wattloom.jobs import averages as average_jobs
from wattloom.jobs import exports as export_jobs
from wattloom.jobs import maintenance, storage
from wattloom.jobs.replay import replay_archives, republish_history
from wattloom.jobs.retention import TieredHistory
from wattloom.operators.averages import DEFAULT_WINDOW, Windows
from wattloom.operators.panes import PaneTrigger
from wattloom.operators.reshape import filter_building
from wattloom.operators.wide import normalize_archive
from wattloom.sources import files, schemas
from wattloom.sources.catalog_files import read_layouts
from wattloom.sources.history import (
    BuildingHistory,
    estimate_bucket_count,
    open_averages_by_date,
    open_history,
    read_building,
)
from wattloom.sources.line_files import read_archive, read_export
from wattloom.sources.tables import Table, create_empty_df, read_rows
from wattloom.sources.topics import read_published_messages
from wattloom.sources.views import register_tables
from wattloom.streaming import event_time, monitors, serving
from wattloom.streaming import ingest as main_job
from wattloom.streaming.job import DEFAULT_DELAY, RunMode, StreamJob


def prepare_archives(
    spark: SparkSession, exports: str, output: str, compression: str = "gzip"
) -> None:
    """Convert semicolon-delimited exports to sorted CSV archives, with schemas and a quarantine."""
    export_jobs.prepare_archives(read_export(spark, exports), output, compression)


def update_catalog(
    spark: SparkSession, exports: str, catalog: str, base: str | None = None
) -> None:
    """Create or extend a catalog from export headers, preserving existing meter positions.

    With --base, the layouts to extend come from that catalog instead.
    """
    base = base or catalog
    is_new = base == catalog and not files.exists(spark, catalog)
    layouts = (
        create_empty_df(spark, schemas.LAYOUTS) if is_new else read_layouts(spark, base)
    )
    export_jobs.merge_catalog(layouts, read_export(spark, exports), catalog)


def load_exports(
    spark: SparkSession,
    exports: str,
    history: str,
    quarantine: str,
    buckets: int | None = None,
) -> None:
    """Load exports into a history table bucketed by building, skipping files already loaded."""
    lines = read_export(spark, exports)
    export_jobs.load_exports(
        lines,
        BuildingHistory(spark, history, buckets or estimate_bucket_count(lines)),
        Table(spark, quarantine, schemas.REJECTED_LINES),
    )


def replay(
    spark: SparkSession,
    archives: str,
    topic: str,
    quarantine: str,
    start: str | None = None,
    step: int = SECONDS_PER_SLOT,
    first_building: int = 1,
    catalog: str | None = None,
) -> None:
    """Publish archives as messages from --start (default: now), --step seconds per 15-minute slot.

    The output of prepare-archives keeps its building ids. In other archives, ids are assigned
    sequentially, starting from the `first_building_id=<id>` directory name if present, otherwise
    from --first-building. With --catalog, values are sent in catalog order, not archive order.
    """
    prepared = export_jobs.PreparedArchives(spark, archives)
    if files.exists(spark, prepared.path("catalog")):
        lines = prepared.checked_lines()
    else:
        lines = normalize_archive(read_archive(spark, archives, first_building))
    quarantine_table = Table(spark, quarantine, schemas.REJECTED_LINES)
    layouts = read_layouts(spark, catalog) if catalog else None
    replay_archives(
        lines, topic, quarantine_table, start or datetime.now(UTC), step, layouts
    )


def export_to_averages(
    spark: SparkSession, exports: str, output: str, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Run the full pipeline from exports through archives and a topic to history and averages."""
    lines = read_export(spark, exports)
    return export_jobs.export_to_averages(lines, output, Windows(window)).read()


def ingest(
    spark: SparkSession,
    topic: str,
    catalog: str,
    folder: str,
    history: str | None = None,
    averages: str | None = None,
    means_topic: str | None = None,
    window: int = DEFAULT_WINDOW,
    period: int | None = None,
    rounding: str = "half_up",
    additions: str | None = None,
    buckets: int = 32,
    write_rows: int = 0,
    interval: str | None = None,
    batch_bytes: int | None = None,
    delay: int = DEFAULT_DELAY,
    final: bool = False,
    clock: str | None = None,
) -> None:
    """Run the main job: store each building's history, and store and publish its sliding averages.

    Windows last --window seconds and slide every --period seconds (default: half the window).
    Checkpoints and outputs without an explicit path are written under the job folder. With
    --interval the job runs until stopped; otherwise it processes the available data and exits.
    --final closes all windows at the end of the input. Windows wait --delay seconds for late data.
    While the topic is idle, a running job closes windows using the current time, or --clock if set.

    The catalog and the meter table in --additions may change while the job runs. The history table
    has --buckets directories per date and at most --write-rows rows per file.
    """
    mode = RunMode(interval, batch_bytes, delay, final, clock)
    job = StreamJob(
        spark, folder, mode, history=history, averages=averages, means_topic=means_topic
    )
    windows = Windows(window, period)
    main_job.ingest_meter_stream(
        job,
        topic,
        catalog,
        windows,
        rounding,
        buckets,
        additions=additions,
        write_rows=write_rows,
    )
    job.run()


def follow(
    spark: SparkSession,
    outputs: str,
    topic: str,
    catalog: str,
    folder: str,
    window: int = DEFAULT_WINDOW,
    period: int | None = None,
    additions: str | None = None,
    climate: str | None = None,
    limits_from: str | None = None,
    interval: str | None = None,
    batch_bytes: int | None = None,
    delay: int = DEFAULT_DELAY,
    final: bool = False,
    clock: str | None = None,
) -> None:
    """Stream the readings topic into additional tables, with the same run options as ingest.

    The outputs, separated by commas, are any of: history, rejects,
    means_topic, window_counts, event_time_means, closed_windows, panes, meter_averages,
    unique_readings, silence_log, alerts (with --limits-from, a history table) and
    load_with_temperature (with --climate). The topic is parsed once for all outputs.
    """
    job = StreamJob(spark, folder, RunMode(interval, batch_bytes, delay, final, clock))
    source_args = (job, topic, catalog)
    windows = Windows(window, period)
    output_builders = {
        "history": lambda: main_job.store_history(*source_args),
        "rejects": lambda: main_job.quarantine_messages(*source_args),
        "means_topic": lambda: main_job.publish_means(*source_args, windows),
        "window_counts": lambda: monitors.window_counts(*source_args, windows),
        "event_time_means": lambda: serving.event_time_mean(*source_args, windows),
        "closed_windows": lambda: event_time.stream_closed_window_means(
            *source_args, windows
        ),
        "panes": lambda: event_time.tumbling_panes(
            *source_args, PaneTrigger(window, lateness=window // 2)
        ),
        "meter_averages": lambda: serving.upsert_meter_averages(*source_args, window),
        "unique_readings": lambda: serving.deduplicate_readings(*source_args),
        "silence_log": lambda: monitors.detect_silent_buildings(*source_args),
    }
    if limits_from:
        limits = percentile_limits(read_rows(spark, limits_from, schemas.READINGS))
        output_builders["alerts"] = lambda: monitors.detect_overloads(
            *source_args, limits, windows
        )
    if climate:
        output_builders["load_with_temperature"] = (
            lambda: serving.load_with_temperature(*source_args, climate)
        )

    requested_outputs = set(outputs.split(","))
    if unknown := requested_outputs - set(output_builders):
        raise ValueError(
            f"unknown output, or its option is missing: {', '.join(sorted(unknown))}"
        )
    job.readings(topic, catalog, additions)
    for name in sorted(requested_outputs):
        output_builders[name]()
    job.run()


def follow_means(
    spark: SparkSession,
    means_topic: str,
    folder: str,
    rounding: str = "half_up",
    interval: str | None = None,
) -> None:
    """Consume a means topic: append to averages, and update current_averages and total_load."""
    job = StreamJob(spark, folder, RunMode(interval))
    main_job.load_mean_messages(job, means_topic, rounding)
    serving.serve_current_average(job, means_topic)
    serving.serve_total_load(job, means_topic)
    job.run()


def heartbeat(spark: SparkSession, folder: str, now: str | None = None) -> None:
    """Advance the clock of the streaming job in a folder, effective from its next batch or run."""
    StreamJob(spark, folder).heartbeat(now or datetime.now(UTC))


def show_building(
    spark: SparkSession, history: str, catalog: str, building_id: int
) -> DataFrame:
    """Show one building's history, with a column for each of its meters."""
    history_table = _open_existing_history(spark, history)
    layouts = read_layouts(spark, catalog)
    readings = read_building(history_table, building_id, history_table.read())
    return filter_building(readings, building_id, layouts).orderBy("reading_ts")


def sql(
    spark: SparkSession,
    history: str,
    averages: str,
    catalog: str,
    statement: str,
    buildings: str = "",
    prefix: str = "",
    additions: str | None = None,
) -> DataFrame:
    """Run SQL against the history and averages tables, and building<id> for each of --buildings."""
    tables = _open_existing_history(spark, history), open_averages_by_date(
        spark, averages
    )
    register_tables(
        *tables, read_layouts(spark, catalog, additions), _ids(buildings), prefix
    )
    return spark.sql(statement)


def store(
    spark: SparkSession, readings: str, history: str, by_building: bool = False
) -> None:
    """Write Parquet readings to a history table, partitioned by date or by building."""
    write_history = (
        storage.route_by_building if by_building else storage.partition_by_date
    )
    write_history(read_rows(spark, readings, schemas.HISTORY), history)


def building_tables(
    spark: SparkSession, history: str, catalog: str, output: str, buildings: str = ""
) -> None:
    """Write one CSV table with its own schema for each of --buildings (default: all)."""
    building_filter = (
        col("building_id").isin(_ids(buildings)) if buildings else lit(True)
    )
    readings = read_rows(spark, history, schemas.READINGS).filter(building_filter)
    layouts = read_layouts(spark, catalog).filter(building_filter)
    print(storage.write_building_tables(readings, layouts, output))


def backfill_averages(
    spark: SparkSession,
    history: str,
    averages: str,
    window: int = DEFAULT_WINDOW,
    period: int | None = None,
) -> None:
    """Overwrite an averages table with sliding averages recomputed from a history table."""
    readings = read_rows(spark, history, schemas.READINGS)
    average_jobs.backfill_averages(readings, averages, Windows(window, period))


def merge_messages(
    spark: SparkSession, topic: str, catalog: str, history: str, rejects: str
) -> None:
    """Upsert new and corrected readings from a file-based topic into a history table."""
    maintenance.merge_messages(
        open_history(spark, history),
        read_published_messages(spark, files.require_path(spark, topic)),
        read_layouts(spark, catalog),
        Table(spark, rejects, schemas.REJECTED_MESSAGES),
    )


def backfill_history(spark: SparkSession, exports: str, history: str) -> None:
    """Backfill missing readings in a history table from export files."""
    maintenance.backfill_from_exports(
        open_history(spark, history), read_export(spark, exports)
    )


def compact(spark: SparkSession, history: str) -> None:
    """Rewrite a history table, deduplicating by building and timestamp."""
    maintenance.compact_history(_open_existing_history(spark, history))


def roll_up(spark: SparkSession, history: str, summaries: str, cutoff: str) -> None:
    """Replace readings before the cutoff in a date-partitioned history with hourly summaries."""
    TieredHistory(_open_existing_history(spark, history), summaries).retire_before(
        date.fromisoformat(cutoff)
    )


def reprocess(
    spark: SparkSession, rejects: str, catalog: str, exports: str, history: str
) -> None:
    """Recover quarantined messages for buildings whose layout is now in an export header."""
    n_recovered = maintenance.reprocess_unknown_buildings(
        Table(spark, files.require_path(spark, rejects), schemas.REJECTED_MESSAGES),
        open_history(spark, history),
        read_layouts(spark, catalog),
        read_export(spark, exports),
    )
    print(f"recovered {n_recovered} messages")


def daily_energy(
    spark: SparkSession, history: str, output: str, since: str | None = None
) -> None:
    """Build the daily energy table, or refresh only days affected by arrivals from --since on."""
    readings = _open_existing_history(spark, history).read()
    daily_table = maintenance.daily_energy_table(spark, output)
    if since:
        new_readings = readings.filter(col("arrival_ts") >= timestamp_literal(since))
        maintenance.refresh_daily_energy(daily_table, readings, new_readings)
    else:
        maintenance.build_daily_energy(daily_table, readings)


def republish(
    spark: SparkSession,
    history: str,
    catalog: str,
    topic: str,
    set_aside: str,
    label: str | None = None,
) -> None:
    """Publish a history table to a topic. Rerunning with the same --label publishes nothing."""
    readings = read_rows(spark, history, schemas.READINGS)
    unmatched_table = Table(spark, set_aside, schemas.READINGS)
    republish_history(
        readings, read_layouts(spark, catalog), topic, unmatched_table, label
    )


def _ids(ids_csv: str) -> list[int]:
    return [int(token) for token in ids_csv.split(",") if token]


def _open_existing_history(spark: SparkSession, history: str) -> Table:
    return open_history(spark, files.require_path(spark, history))
