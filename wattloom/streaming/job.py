"""Shared streaming infrastructure: single-pass parsing, arrival ordering, a clock and checkpoints.

    topic --intake--+--> order-independent writers (history, rejects, totals)
                    +--> inbox --in arrival order--> queries (windows, panes, silences, ...)

Both stages process bounded micro-batches, and results do not depend on batch boundaries.
"""

import logging
import re
import sys
import threading
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, timestamp_micros, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from wattloom.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    add_micros,
    epoch_micros,
)
from wattloom.operators.averages import Windows
from wattloom.operators.messages import (
    filter_accepted,
    parse_means,
    parse_readings,
    drop_valid_payloads,
)
from wattloom.operators.skew import (
    TASK_BYTES,
    bounded_tasks,
    bounded_tasks_for_size,
    repartition_small_input,
)
from wattloom.session import default_settings, runs_on_one_machine
from wattloom.sources import files, schemas
from wattloom.sources.catalog_files import read_layouts
from wattloom.sources.tables import Partitioning, Table, make_batch_label
from wattloom.sources.topics import read_folder_stream, is_kafka, read_messages
from wattloom.sources.workspace import cached
from wattloom.streaming.inbox import Inbox

logger = logging.getLogger(__name__)

# Called with a micro-batch and a label that is stable across retries of that batch.
BatchWriter = Callable[[DataFrame, str], object]

DEFAULT_DELAY = 60
UNLIMITED = sys.maxsize
_BATCH_BYTES_PER_CORE = 256 << 20

# A tick is a synthetic timeline row that advances the clock and has no building ID.
IS_TICK = "building_id IS NULL"
# End-of-input sentinel for a final run, in epoch microseconds: later than any four-digit year.
END_OF_TIME = 20_000 * 365 * SECONDS_PER_DAY * MICROS_PER_SECOND
# Offset in seconds that exceeds the span from year 0 to the Unix epoch.
_BEFORE_EPOCH = 2_000 * 365 * SECONDS_PER_DAY

# Spark retains progress for 100 batches, so polling this often catches all that dropped rows.
_REPORT_SECONDS = 10
_UNIT_SECONDS = {
    "millisecond": 0.001,
    "second": 1,
    "minute": 60,
    "hour": SECONDS_PER_HOUR,
    "day": SECONDS_PER_DAY,
}
_STREAMING = "org.apache.spark.sql.execution.streaming"
_FINISHED = "a final run has closed all windows: use a new checkpoint for further input"


@dataclass(frozen=True)
class RunMode:
    """Settings that control how a job consumes its input.

    interval: poll for input at this interval until stopped. None stops once all available input
        is processed.
    batch_bytes: maximum input size per batch. None means 256 MB of topic data, or 500,000 ordered
        messages, per core, so that a backlog is processed in batches that fit the cluster and are
        committed individually.
    delay: watermark delay in seconds, i.e. how long results wait for out-of-order messages.
    final: treat the input as complete and close all windows at the end of the run.
    clock: the job's clock value once it has read all input. Defaults to the current time if
        `interval` is set, and otherwise to the latest arrival time.
    """

    interval: str | None = None
    batch_bytes: int | None = None
    delay: int = DEFAULT_DELAY
    final: bool = False
    clock: datetime | str | None = None

    def __post_init__(self):
        if self.interval and self.final:
            raise ValueError(
                "a job that runs until stopped has no end of input to wait for"
            )

    @property
    def pause(self) -> float:
        """The polling `interval` in seconds."""
        match = re.fullmatch(rf"(\d+) *({'|'.join(_UNIT_SECONDS)})s?", self.interval)
        if not match:
            raise ValueError(
                f"an interval is spelled like '30 seconds', not {self.interval!r}"
            )
        return int(match[1]) * _UNIT_SECONDS[match[2]]


CATCH_UP = RunMode()
TO_THE_END = RunMode(final=True)


@dataclass
class SourceQuery:
    """The single query that reads and parses a job's topic."""

    topic: str
    inbox: Inbox
    catalog: str | None = None
    additions: str | None = None
    writers: dict[str, BatchWriter] = field(default_factory=dict)
    ordered_columns: set[str] = field(default_factory=set)

    def for_each_batch(self, name: str, writer: BatchWriter) -> None:
        """Register a writer for unordered batches of parsed messages, including malformed ones."""
        self.writers[name] = writer

    def timeline(self, *columns: str) -> DataFrame:
        """Return a stream of valid messages and the job's ticks, in arrival order."""
        selected_columns = list(dict.fromkeys(["building_id", "arrival_ts", *columns]))
        self.ordered_columns.update(selected_columns)
        return self.inbox.follow().select(selected_columns)

    def in_order(self, *columns: str) -> DataFrame:
        """Return the `timeline` with ticks filtered out."""
        return self.timeline(*columns).filter(f"NOT ({IS_TICK})")

    def take(self, messages: DataFrame, label: str) -> None:
        """Parse one batch against the current catalog and pass it to all registered consumers.

        A large catalog requires a sort-merge join, so shuffle partitions scale with batch size.
        """
        with bounded_tasks(messages):
            self._hand_out(messages, label)

    def _hand_out(self, messages: DataFrame, label: str) -> None:
        if self.catalog:
            layouts = read_layouts(self.inbox.spark, self.catalog, self.additions)
            parsed = parse_readings(messages, layouts)
        else:
            parsed = parse_means(messages)
        writers = [
            *self.writers.values(),
            *([self._keep] if self.ordered_columns else []),
        ]
        if len(writers) == 1:
            writers[0](parsed, label)
            return
        with cached(drop_valid_payloads(parsed)) as cached_batch:
            for writer in writers:
                writer(cached_batch, label)

    def _keep(self, parsed: DataFrame, label: str) -> None:
        self.inbox.add(filter_accepted(parsed).select(*self.ordered_columns), label)


class StreamJob:
    """Streaming queries over one topic, with their outputs and checkpoints under one directory.

    Keyword arguments override individual output paths, e.g. `history="hdfs:///history"`. A job
    restarted with the same `folder` resumes from its checkpoints.
    """

    def __init__(
        self, spark: SparkSession, folder: str, mode: RunMode = CATCH_UP, **paths: str
    ):
        self.spark = spark
        self.mode = mode
        self._folder = folder
        self._paths = paths
        self._intake: SourceQuery | None = None
        self._queries: dict[str, tuple[DataFrame, BatchWriter]] = {}
        self._started: dict[str, StreamingQuery] = {}
        self._reported: dict[str, int] = {}
        self._next_report: dict[str, float] = {}
        self._stopping = threading.Event()

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return self._paths.get(name) or f"{self._folder}/{name}"

    def table(
        self, name: str, schema: str, partitioning: Partitioning | None = None
    ) -> Table:
        """Return the named output table."""
        return Table(self.spark, self.path(name), schema, partitioning)

    def readings(
        self, topic: str, catalog: str, additions: str | None = None
    ) -> SourceQuery:
        """Subscribe to a readings topic. All outputs of the job share the subscription.

        The catalog and its `additions` are reloaded for each batch, so all outputs pick up new
        buildings and meters immediately, without a restart.
        """
        source = self._subscribe(topic, catalog, schemas.PARSED_READINGS)
        source.additions = additions or source.additions
        return source

    def means(self, topic: str) -> SourceQuery:
        """Subscribe to a means topic."""
        return self._subscribe(topic, None, schemas.PARSED_MEANS)

    def follow(self, folder: str, schema: str) -> DataFrame:
        """Read a Parquet directory as an unordered stream."""
        return read_folder_stream(self.spark, folder, schema, self._batch_bytes())

    def for_each_batch(self, name: str, stream: DataFrame, writer: BatchWriter) -> None:
        """Register a query. `writer` must pass the label to its tables to keep retries idempotent."""
        if name in self._queries:
            raise ValueError(f"this job already has a query called {name}")
        self._queries[name] = (stream, writer)

    def for_closed_windows(
        self,
        name: str,
        timeline: DataFrame,
        windows: Windows,
        time_column: str,
        aggregate: Callable[[DataFrame, Column], DataFrame],
        writer: BatchWriter,
    ) -> None:
        """Register a query that emits each window once, when the watermark passes its end.

        Spark only advances the watermark on new rows, so ticks advance it while the topic is idle.
        """
        # Spark's watermark starts at 1970, but a meter whose clock was reset can report an earlier
        # time. Shift event times forward by whole periods, then shift them back in the result.
        offset_micros = (
            0 if time_column == "arrival_ts" else windows.whole_periods(_BEFORE_EPOCH)
        )
        watermarked = timeline.withColumn(
            time_column, add_micros(time_column, offset_micros)
        ).withWatermark(time_column, f"{self.mode.delay} seconds")
        aggregated = aggregate(watermarked, windows.over(time_column))

        def write_batch(batch: DataFrame, label: str) -> None:
            # Spark commits window state only if the batch is fully consumed, once. Cache and count
            # it here, since a writer may read it twice or skip it as already written.
            unshifted = batch.withColumn(
                "window_start", add_micros("window_start", -offset_micros)
            )
            with cached(unshifted.filter(f"NOT ({IS_TICK})")) as closed_windows:
                if closed_windows.count():
                    writer(closed_windows, label)

        self.for_each_batch(name, aggregated, write_batch)

    def time_reached(self) -> Column:
        """Return, per timeline row, the time up to which input is complete, in epoch microseconds."""
        delay_micros = when(
            expr(IS_TICK), self.mode.delay * MICROS_PER_SECOND
        ).otherwise(0)
        return unix_micros("arrival_ts") - delay_micros

    def heartbeat(self, now: datetime | str) -> None:
        """Advance the job's clock to `now`, effective from the next poll of the topic.

        Any process that knows the job's directory may call this, even while the job is running.
        """
        files.make_folder(
            self.spark, self._checkpoint(f"heartbeats/{epoch_micros(now)}")
        )

    def run(self) -> None:
        """Run all queries according to the run mode. If one fails, all are stopped.

        After a final run, new input is rejected before anything is written.
        """
        if self._is_finished() and not self.mode.final:
            raise ValueError(_FINISHED)
        poll_seconds = self.mode.pause if self.mode.interval else None
        self._started = {}
        self._stopping.clear()
        try:
            self._take_in()
            for name, (stream, writer) in self._queries.items():
                self._start(name, stream, writer, self.mode.interval)
            while poll_seconds is not None and not self._stopping.wait(poll_seconds):
                self._check(*self._queries)
                self._take_in()
            self._await(*self._queries)
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop `run` from another thread. The next run replays any interrupted batch."""
        self._stopping.set()
        for query in list(self._started.values()):
            query.stop()

    def progress(self, name: str) -> list:
        """Return the recent progress updates of the named query."""
        return self._started[name].recentProgress

    def _subscribe(self, topic: str, catalog: str | None, schema: str) -> SourceQuery:
        if self._intake is None:
            inbox = Inbox(
                self.spark, self._checkpoint("inbox"), schema, self.mode.batch_bytes
            )
            self._intake = SourceQuery(topic, inbox, catalog)
        if (self._intake.topic, self._intake.catalog) != (topic, catalog):
            raise ValueError(f"this job already follows {self._intake.topic}")
        return self._intake

    def _take_in(self) -> None:
        """Parse all available messages, then release them in arrival order along with a tick."""
        if (source := self._intake) is None:
            return
        # Read the clock first, so the tick is never emitted ahead of messages that arrived earlier.
        now = self._now()
        messages = self._messages(source.topic)
        is_finished = self._is_finished()
        output_signature = " ".join(sorted([*source.writers, *source.ordered_columns]))
        if (
            files.get_or_create_metadata(
                self.spark, self._checkpoint("served"), output_signature
            )
            != output_signature
        ):
            raise ValueError(
                "this checkpoint belongs to a job with other outputs: use a new one"
            )

        def reject_batch(*_) -> None:
            raise ValueError(_FINISHED)

        try:
            # A file source partitions each batch using the session config in effect at that time.
            with bounded_tasks_for_size(self.spark):
                self._start(
                    "intake", messages, reject_batch if is_finished else source.take
                )
                self._await("intake")
        except StreamingQueryException as error:
            if _FINISHED in str(error):
                raise ValueError(_FINISHED) from error
            raise
        if self._stopping.is_set():
            return
        if self.mode.final:
            files.make_folder(self.spark, self._checkpoint("finished"))
        if source.ordered_columns:
            time_columns = source.ordered_columns & {"arrival_ts", "reading_ts"}
            tick_columns = [
                timestamp_micros(lit(now)).alias(name) for name in time_columns
            ]
            source.inbox.release(
                None
                if now is None
                else self.spark.range(0, 1, 1, 1).select(tick_columns)
            )

    def _now(self) -> int | None:
        """Return the job's clock in epoch microseconds, or None if only messages advance it."""
        if self.mode.final:
            return END_OF_TIME
        timestamps = [
            int(name)
            for name in files.list_names(self.spark, self._checkpoint("heartbeats"))
        ]
        if self.mode.clock or self.mode.interval:
            timestamps.append(epoch_micros(self.mode.clock or datetime.now(UTC)))
        return max(timestamps, default=None)

    def _messages(self, topic: str) -> DataFrame:
        if is_kafka(topic):
            return read_messages(self.spark, topic, self._batch_bytes())
        n_bytes = files.get_total_bytes(
            self.spark, files.require_path(self.spark, topic)
        )
        return repartition_small_input(
            read_messages(self.spark, topic, self._batch_bytes()), n_bytes
        )

    def _batch_bytes(self) -> int:
        n_cores = self.spark.sparkContext.defaultParallelism
        return self.mode.batch_bytes or n_cores * _BATCH_BYTES_PER_CORE

    def _checkpoint(self, name: str) -> str:
        return f"{self.path('checkpoint')}/{name}"

    def _is_finished(self) -> bool:
        return files.exists(self.spark, self._checkpoint("finished"))

    def _start(
        self,
        name: str,
        stream: DataFrame,
        writer: BatchWriter,
        interval: str | None = None,
    ) -> None:
        if self._stopping.is_set():
            return
        # Batch IDs restart with each new checkpoint, so labels include a per-checkpoint writer ID.
        writer_id_path = self._checkpoint(f"{name}/writer")
        writer_id = files.get_or_create_metadata(
            self.spark, writer_id_path, uuid.uuid4().hex[:12]
        )
        # A query captures the session config at startup. Its joins and writes sort each task's
        # entire shuffle input, so Spark must not coalesce shuffle partitions into large ones.
        with (
            default_settings(self.spark, self._settings()),
            bounded_tasks_for_size(self.spark, shuffle_bytes=TASK_BYTES),
        ):
            self._started[name] = (
                stream.writeStream.option("checkpointLocation", self._checkpoint(name))
                .trigger(
                    **(
                        {"processingTime": interval}
                        if interval
                        else {"availableNow": True}
                    )
                )
                .foreachBatch(
                    lambda batch, batch_id: writer(
                        batch, make_batch_label(writer_id, batch_id)
                    )
                )
                .start()
            )

    def _await(self, *names: str) -> None:
        while not self._stopping.is_set() and (active_queries := self._check(*names)):
            active_queries[0].awaitTermination(1)

    def _check(self, *names: str) -> list[StreamingQuery]:
        """Return the active queries, re-raising any query failure and logging dropped late rows."""
        active_queries = [
            self._started[name] for name in names if self._started[name].isActive
        ]
        for name in names:
            if error := self._started[name].exception():
                raise error
            is_report_due = time.monotonic() > self._next_report.get(name, 0)
            if name != "intake" and (
                is_report_due or self._started[name] not in active_queries
            ):
                self._next_report[name] = time.monotonic() + _REPORT_SECONDS
                self._report_late_rows(name)
        return active_queries

    def _report_late_rows(self, name: str) -> None:
        for progress in self.progress(name):
            n_dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if n_dropped and progress.batchId > self._reported.get(name, -1):
                self._reported[name] = progress.batchId
                logger.warning(
                    "%s: %d contributions came after their window closed",
                    name,
                    n_dropped,
                )

    def _settings(self) -> dict[str, str]:
        """Return config defaults for the queries only. Values set on the session take precedence."""
        # No query chains stateful operators. Disallowing that makes Spark filter late rows by the
        # current watermark instead of the previous batch's.
        settings = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
        if not runs_on_one_machine(self.spark):
            provider = f"{_STREAMING}.state.RocksDBStateStoreProvider"
            settings["spark.sql.streaming.stateStore.providerClass"] = provider
        if files.get_scheme(self.spark, self.path("checkpoint")) == "file":
            # A mounted file system already provides atomic renames and checksums.
            manager = f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
            settings["spark.sql.streaming.checkpointFileManagerClass"] = manager
            settings["spark.sql.streaming.checkpoint.fileChecksum.enabled"] = "false"
        return settings
