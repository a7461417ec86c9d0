"""Streaming monitors for the readings topic: message volume, silent buildings and overloads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
)

from wattloom.functions.times import add_seconds, period_index
from wattloom.operators.averages import Windows, count_by_building
from wattloom.operators.skew import join_dimension
from wattloom.sources import schemas
from wattloom.sources.tables import Table
from wattloom.sources.workspace import cached
from wattloom.streaming.ingest import add_closed_means_query
from wattloom.streaming.job import END_OF_TIME, IS_TICK, StreamJob

# Slightly longer than three missed 15-minute reporting intervals.
DEFAULT_SILENCE_SECONDS = 3_000

WINDOW_COUNTS = (
    "window_start timestamp, building_id bigint, n_messages bigint, n_values bigint"
)
LIMITS = "building_id bigint, limit_wh double"
ALERTS = f"{schemas.MEANS}, limit_wh double"
SILENCE_LOG = "building_id bigint, silent_from timestamp, resumed_at timestamp"
LAST_SEEN = "building_id bigint, last_sign timestamp, reported boolean"


def window_counts(
    job: StreamJob, topic: str, catalog: str, windows: Windows = Windows()
) -> Table:
    """Append message and main-meter value counts per building and window to `window_counts`."""
    counts = job.table("window_counts", WINDOW_COUNTS)
    readings = job.readings(topic, catalog).timeline("gen")
    job.for_closed_windows(
        "window_counts",
        readings,
        windows,
        "arrival_ts",
        count_by_building,
        counts.append,
    )
    return counts


def detect_overloads(
    job: StreamJob,
    topic: str,
    catalog: str,
    limits: DataFrame,
    windows: Windows = Windows(),
) -> Table:
    """Append to `alerts` each closed window whose mean exceeds its building's `limit_wh`.

    The limits are materialized once at startup to avoid recomputing them for each batch.
    """
    limits_table = job.table("limits", LIMITS)
    limits_table.replace(limits)
    alerts = job.table("alerts", ALERTS)

    def write_batch(means: DataFrame, label: str) -> None:
        with_limits = join_dimension(
            means, limits_table.read(), "building_id", spread_by="window_start"
        )
        alerts.append(with_limits.filter("gen_mean > limit_wh"), label)

    add_closed_means_query(
        job,
        "alerts",
        job.readings(topic, catalog).timeline("gen"),
        windows,
        write_batch,
    )
    return alerts


def detect_silent_buildings(
    job: StreamJob, topic: str, catalog: str, gap: int = DEFAULT_SILENCE_SECONDS
) -> Table:
    """Append to `silence_log` when a building sends no messages for more than `gap` seconds.

    The clock is the latest arrival from any building or the job's latest tick, so an ongoing
    silence is logged even if it affects all buildings. It is logged again with `resumed_at` when
    it ends. Use `silences` to deduplicate the log to one row per silence.
    """
    silence_log = job.table("silence_log", SILENCE_LOG)
    last_seen = job.table("last_seen", LAST_SEEN)
    deadline = add_seconds("last_sign", gap)

    def write_batch(batch: DataFrame, label: str) -> None:
        with cached(
            _sessionize_activity(batch, last_seen.read(), gap)
        ) as sessions_with_ticks:
            clock = sessions_with_ticks.agg(F.max("last_sign")).scalar()
            sessions = sessions_with_ticks.filter(f"NOT ({IS_TICK})")
            flagged = sessions.withColumn(
                "silent", coalesce("resumed_at", clock) > deadline
            )
            new_entries = flagged.filter(
                "silent AND (resumed_at IS NOT NULL OR NOT reported)"
            )
            # Write the log first: until `last_seen` is replaced, a retry computes the same entries.
            silence_log.append(
                new_entries.withColumnRenamed("last_sign", "silent_from"), label
            )
            latest_sessions = flagged.filter("resumed_at IS NULL")
            last_seen.replace(
                latest_sessions.withColumn("reported", expr("reported OR silent")),
                label,
            )

    # Exclude the end-of-input sentinel: it is not a real time and must not mark buildings as silent.
    timeline = job.readings(topic, catalog).timeline()
    without_sentinel = timeline.filter(unix_micros("arrival_ts") < END_OF_TIME)
    events = without_sentinel.withColumn(
        "arrival_ts", timestamp_micros(job.time_reached())
    )
    job.for_each_batch("silences", events, write_batch)
    return silence_log


def silences(silence_log: DataFrame) -> DataFrame:
    """Deduplicate the log to one row per silence, with a null `resumed_at` if it is ongoing."""
    return silence_log.groupBy("building_id", "silent_from").agg(
        F.max("resumed_at").alias("resumed_at")
    )


def _sessionize_activity(
    events: DataFrame, last_seen: DataFrame, gap: int
) -> DataFrame:
    """Return activity sessions per building, each with its `last_sign` and the next one's start.

    A silence cannot fit within a period of `gap` seconds, so only the first and last timestamps
    of each period are shuffled, regardless of how many messages a building sends.
    """
    period_bounds = events.groupBy(
        "building_id", period_index("arrival_ts", gap).alias("period")
    ).agg(
        F.min("arrival_ts").alias("first_sign"),
        F.max("arrival_ts").alias("last_sign"),
        lit(False).alias("reported"),
    )
    previous_state = last_seen.selectExpr(
        "*", "last_sign AS first_sign", "last_sign AS seen_until"
    )
    building_window = Window.partitionBy("building_id")
    # Late events older than the last seen timestamp add no information and must not start a silence.
    sessions = (
        period_bounds.drop("period")
        .unionByName(previous_state, allowMissingColumns=True)
        .withColumn("seen_until", F.max("seen_until").over(building_window))
        .filter("seen_until IS NULL OR last_sign >= seen_until")
    )
    next_session_start = lead("first_sign").over(
        building_window.orderBy("last_sign", "reported")
    )
    return sessions.withColumn("resumed_at", next_session_start)
