"""Windowed means by event time (the meter's reading time), for results that must be finalized."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from wattloom.functions.times import SECONDS_PER_HOUR, add_seconds
from wattloom.operators.averages import Windows
from wattloom.operators.panes import (
    OPEN_WINDOWS_SCHEMA,
    PANES_SCHEMA,
    PaneTrigger,
    advance_panes,
)
from wattloom.sources import schemas
from wattloom.sources.tables import Table
from wattloom.sources.workspace import cached
from wattloom.streaming.ingest import add_closed_means_query
from wattloom.streaming.job import StreamJob


def stream_closed_window_means(
    job: StreamJob,
    topic: str,
    catalog: str,
    windows: Windows = Windows(),
    max_lead_seconds: int = SECONDS_PER_HOUR,
) -> Table:
    """Append each window's final mean to `closed_windows` once, dropping late data.

    A window closes when the watermark (maximum event time minus the job's delay) reaches its end.
    Messages with an event time more than `max_lead_seconds` after their arrival are filtered out,
    because a single fast meter clock would close every other building's windows early.
    """
    closed_windows = job.table("closed_windows", schemas.MEANS)
    is_within_max_lead = col("reading_ts") <= add_seconds(
        "arrival_ts", max_lead_seconds
    )
    readings = (
        job.readings(topic, catalog)
        .timeline("reading_ts", "gen")
        .filter(is_within_max_lead)
    )
    add_closed_means_query(
        job, "closed_windows", readings, windows, closed_windows.append, "reading_ts"
    )
    return closed_windows


def tumbling_panes(
    job: StreamJob, topic: str, catalog: str, trigger: PaneTrigger = PaneTrigger()
) -> Table:
    """Append accumulating early, on-time and late means of tumbling windows to `panes`.

    Running totals for open windows are stored in the `open_windows` table between batches. Unlike
    a per-key state function, this distributes even a single building's messages across tasks.
    The job's ticks fire on-time and final panes while the topic is idle, and at the end of input.
    """
    panes = job.table("panes", PANES_SCHEMA)
    open_windows = job.table("open_windows", OPEN_WINDOWS_SCHEMA)

    def write_batch(batch: DataFrame, label: str) -> None:
        with cached(batch.withColumn("row_tag", spark_partition_id())) as readings:
            previous_clock = open_windows.properties().get("clock")
            clock_expr = greatest(F.max(job.time_reached()), lit(previous_clock))
            if (now := readings.agg(clock_expr).first()[0]) is not None:
                fired_panes, new_state = advance_panes(
                    readings, open_windows.read(), trigger, previous_clock, now
                )
                # Write panes first: until the state is replaced, a retry computes the same panes.
                panes.append(fired_panes, label)
                open_windows.replace(new_state, label, clock=now)

    timeline = job.readings(topic, catalog).timeline("reading_ts", "message_id", "gen")
    job.for_each_batch("panes", timeline, write_batch)
    return panes
