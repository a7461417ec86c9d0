"""Replay stored data to a topic. There is no rate limit: consumers choose their own batch size."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from wattloom.functions.text import strip_line_ending
from wattloom.functions.times import as_utc, rescale_time
from wattloom.operators import wide
from wattloom.operators.messages import encode_cells, encode_readings, filter_rejected
from wattloom.sources import files, schemas
from wattloom.sources.ledger import claim_new_files, quarantine_lines
from wattloom.sources.tables import Table
from wattloom.sources.topics import to_messages, is_kafka, publish
from wattloom.sources.workspace import cached

# Metadata columns alongside the payload record each message's lineage.
ARCHIVE_MESSAGES_SCHEMA = f"{schemas.MESSAGES}, replay string, file_id bigint, line_no bigint, building_id bigint"
HISTORY_MESSAGES_SCHEMA = (
    f"{schemas.MESSAGES}, building_id bigint, reading_ts timestamp"
)


def replay_archives(
    validated_lines: DataFrame,
    topic: str,
    quarantine: Table,
    start: datetime | str,
    step: int,
    layouts: DataFrame | None = None,
) -> None:
    """Publish one message per archive line and building, preserving the raw values.

    Every archive begins at `start`, and each 15-minute slot lasts `step` seconds. For file-based
    topics, archives already published with the same start and step are skipped. Malformed lines
    are quarantined; repeated headers are dropped.

    Consumers map values to meters by position. If an archive's meter order may differ from the
    consumers' catalog, pass the catalog's `layouts` to send the values in that order instead.
    """
    spark = validated_lines.sparkSession
    replay_id = f"{as_utc(start).isoformat()}/{step}"
    matches_header = strip_line_ending("line_text").eqNullSafe(col("short_header"))
    input_lines = validated_lines.filter(~(matches_header & col("header_ok"))).drop(
        "short_header"
    )
    with cached(input_lines) as lines:
        label = None
        if not is_kafka(topic):
            lines, label = claim_new_files(
                Table(spark, topic, ARCHIVE_MESSAGES_SCHEMA), lines, replay_id
            )
        # Write the quarantine first so that any archive in the topic is fully processed.
        quarantine_lines(quarantine, filter_rejected(lines))

        data_lines = wide.valid_data_lines(lines).drop("line_text")
        file_start_times = data_lines.groupBy("file_id").agg(
            F.min("reading_ts").alias("origin")
        )
        rescaled_lines = wide.join_file_metadata(
            data_lines, file_start_times
        ).withColumn("reading_ts", rescale_time("reading_ts", "origin", start, step))
        readings = wide.split_by_building(rescaled_lines).withColumn(
            "replay", lit(replay_id)
        )
        id_columns = ["replay", "file_id", "line_no", "building_id"]
        messages = to_messages(
            _encode_readings(readings, layouts), col("reading_ts"), id_columns
        )
        publish(messages, topic, label, ARCHIVE_MESSAGES_SCHEMA)


def republish_history(
    readings: DataFrame,
    layouts: DataFrame,
    topic: str,
    unmatched_table: Table,
    label: str | None = None,
) -> None:
    """Publish readings in layout order, writing those of unknown buildings to `unmatched_table`.

    Rerunning with the same `label` publishes nothing.
    """
    lines = encode_readings(readings, layouts)
    sent_at = coalesce("arrival_ts", "reading_ts")
    messages = to_messages(lines.filter("has_layout"), sent_at, ["line", "arrival_ts"])
    publish(messages, topic, label, HISTORY_MESSAGES_SCHEMA)
    unmatched_table.append(lines.filter("NOT has_layout"), label)


def publish_in_batches(
    messages: DataFrame, topic: str, batch_column: Column
) -> Iterator[int]:
    """Publish stored messages to a file-based topic, one batch per value of `batch_column`.

    All messages are staged in a single pass. Each step of the returned iterator makes the next
    batch visible and yields its id. Running a job after each step simulates incremental arrival,
    for example one day at a time.
    """
    spark = messages.sparkSession
    staging_dir = files.new_staging_path(topic)
    batched_messages = messages.withColumn("instalment", batch_column.cast("long"))
    batched_messages.write.partitionBy("instalment").parquet(staging_dir)

    def publish_batch(batch_id: int) -> int:
        files.move(
            spark,
            f"{staging_dir}/instalment={batch_id}",
            f"{topic}/part=instalment-{batch_id}",
        )
        return batch_id

    partition_names = files.list_names(spark, staging_dir)
    return map(
        publish_batch,
        sorted(int(name.removeprefix("instalment=")) for name in partition_names),
    )


def _encode_readings(readings: DataFrame, layouts: DataFrame | None) -> DataFrame:
    """Add a `line` column in layout order, falling back to raw archive values without a layout."""
    raw_lines = encode_cells(readings)
    if layouts is None:
        return raw_lines
    encoded_lines = encode_readings(
        raw_lines.withColumnRenamed("line", "as_written"), layouts
    )
    return encoded_lines.withColumn("line", expr("IF(has_layout, line, as_written)"))
