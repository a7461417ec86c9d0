"""The main ingestion job and its stages: write messages to history, averages and a means topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from wattloom.functions.values import get_rounding_rule, whole_wh
from wattloom.operators.averages import Windows, mean_by_building
from wattloom.operators.messages import (
    filter_accepted,
    encode_averages,
    filter_rejected,
)
from wattloom.sources import schemas
from wattloom.sources.history import (
    DEFAULT_BUCKETS,
    BuildingHistory,
    open_averages_by_date,
)
from wattloom.sources.tables import Table
from wattloom.sources.topics import to_messages, publish
from wattloom.streaming.job import IS_TICK, BatchWriter, SourceQuery, StreamJob


def ingest_meter_stream(
    job: StreamJob,
    topic: str,
    catalog: str,
    windows: Windows = Windows(),
    rounding: str = "half_up",
    buckets: int = DEFAULT_BUCKETS,
    time_column: str = "arrival_ts",
    additions: str | None = None,
    write_rows: int = 0,
) -> Table:
    """Ingest readings into the `history`, `rejects` and `averages` tables and the `means_topic`.

    Each message is parsed and joined to its layout once. Means are computed from three columns of
    the same readings that are written to the history. Windows default to the broker's arrival
    time: with `reading_ts`, one incorrect meter clock could advance the watermark past all other
    data. Returns the averages table.
    """
    write_averages = _make_averages_writer(job, rounding)
    store_history(job, topic, catalog, additions, buckets, write_rows)

    def write_batch(means: DataFrame, label: str) -> None:
        write_averages(means, label)
        publish_averages(means, job.path("means_topic"), label)

    timeline = job.readings(topic, catalog).timeline(time_column, "gen")
    add_closed_means_query(job, "means", timeline, windows, write_batch, time_column)
    return open_averages_table(job)


def store_history(
    job: StreamJob,
    topic: str,
    catalog: str,
    additions: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
    write_rows: int = 0,
) -> BuildingHistory:
    """Append valid messages to `history` and invalid messages to `rejects`.

    The history is partitioned by date and building. `write_rows` is the maximum number of rows
    per history file; 0 means no limit.
    """
    history = BuildingHistory(job.spark, job.path("history"), buckets, dated=True)
    history.rows_per_file = write_rows
    source = job.readings(topic, catalog, additions)
    # Write rejects first. If a catalog update makes a message valid before a retry, the message
    # ends up in both tables instead of being lost.
    _add_rejects_sink(job, source)
    source.for_each_batch(
        "history", lambda parsed, label: history.append(filter_accepted(parsed), label)
    )
    return history


def quarantine_messages(job: StreamJob, topic: str, catalog: str) -> Table:
    """Run validation only: append raw malformed messages and their rejection reasons to `rejects`."""
    return _add_rejects_sink(job, job.readings(topic, catalog))


def publish_means(
    job: StreamJob, topic: str, catalog: str, windows: Windows = Windows()
) -> str:
    """Run publishing only: send each closed window's mean to `means_topic` and return the topic."""
    means_topic = job.path("means_topic")

    def write_batch(means: DataFrame, label: str) -> None:
        publish_averages(means, means_topic, label)

    add_closed_means_query(
        job, "means", job.readings(topic, catalog).timeline("gen"), windows, write_batch
    )
    return means_topic


def load_mean_messages(
    job: StreamJob, means_topic: str, rounding: str = "half_up"
) -> Table:
    """Load a means topic into the `averages` table, routing malformed messages to `rejects`."""
    write_averages = _make_averages_writer(job, rounding)
    source = job.means(means_topic)
    _add_rejects_sink(job, source)
    source.for_each_batch(
        "averages", lambda parsed, label: write_averages(filter_accepted(parsed), label)
    )
    return open_averages_table(job)


def add_closed_means_query(
    job: StreamJob,
    name: str,
    timeline: DataFrame,
    windows: Windows,
    writer: BatchWriter,
    time_column: str = "arrival_ts",
) -> None:
    """Register a query that passes each closed window's main-meter mean to `writer`."""
    readings = timeline.withColumn("gen", whole_wh("gen")).filter(
        f"gen IS NOT NULL OR {IS_TICK}"
    )
    job.for_closed_windows(
        name, readings, windows, time_column, mean_by_building, writer
    )


def publish_averages(means: DataFrame, topic: str, label: str | None = None) -> None:
    """Publish each unrounded mean as one message."""
    id_columns = ["window_start", "building_id"]
    publish(
        to_messages(encode_averages(means), current_timestamp(), id_columns),
        topic,
        label,
    )


def open_averages_table(job: StreamJob) -> Table:
    """Return the job's table of rounded averages, partitioned by date."""
    return open_averages_by_date(job.spark, job.path("averages"))


def open_rejects_table(job: StreamJob) -> Table:
    """Return the job's table of rejected messages."""
    return job.table("rejects", schemas.REJECTED_MESSAGES)


def _add_rejects_sink(job: StreamJob, source: SourceQuery) -> Table:
    rejects = open_rejects_table(job)
    source.for_each_batch(
        "rejects", lambda parsed, label: rejects.append(filter_rejected(parsed), label)
    )
    return rejects


def _make_averages_writer(job: StreamJob, rounding: str) -> BatchWriter:
    averages = open_averages_table(job)
    gen_avg = get_rounding_rule(rounding)("gen_mean")
    return lambda means, label: averages.append(
        means.withColumn("gen_avg", gen_avg), label
    )
