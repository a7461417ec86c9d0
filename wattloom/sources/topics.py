"""Read and write topics: streams of messages `(message_id, arrival_ts, payload)`.

A topic is either a directory of Parquet files or a `kafka://<brokers>/<name>` address, which
requires Spark's Kafka connector.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft, xxhash64

from wattloom.sources import files, schemas
from wattloom.sources.tables import Table, create_empty_df

_KAFKA = "kafka://"
# Low bits of a message ID reserved for the Kafka offset. The high bits store the partition.
_OFFSET_BITS = 48
# Typical message size, used to convert a byte limit because Kafka limits batches by record count.
_MESSAGE_BYTES = 64


def is_kafka(topic: str) -> bool:
    """Return whether the topic is a Kafka address rather than a directory."""
    return topic.startswith(_KAFKA)


def _parse_kafka_address(topic: str) -> tuple[dict[str, str], str]:
    brokers, _, topic_name = topic.removeprefix(_KAFKA).partition("/")
    if not (brokers and topic_name):
        raise ValueError(f"expected {_KAFKA}<brokers>/<name>, not {topic}")
    return {"kafka.bootstrap.servers": brokers}, topic_name


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. The topic should use `LogAppendTime` timestamps."""
    partition_bits = shiftleft(col("partition").cast("long"), _OFFSET_BITS)
    return records.select(
        (partition_bits + col("offset")).alias("message_id"),
        col("timestamp").alias("arrival_ts"),
        col("value").alias("payload"),
    )


def read_folder_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    batch_bytes: int | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files under a directory, oldest first.

    Each micro-batch is limited by `batch_bytes` if set, and otherwise by `batch_files`.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    elif batch_files:
        reader = reader.option("maxFilesPerTrigger", batch_files)
    return reader.parquet(path)


def read_messages(
    spark: SparkSession, topic: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a topic from its earliest message, in micro-batches of about `batch_bytes`."""
    if not is_kafka(topic):
        return read_folder_stream(spark, topic, schemas.MESSAGES, batch_bytes)
    kafka_options, topic_name = _parse_kafka_address(topic)
    reader = spark.readStream.format("kafka").options(**kafka_options)
    if batch_bytes:
        reader = reader.option(
            "maxOffsetsPerTrigger", max(1, batch_bytes // _MESSAGE_BYTES)
        )
    return from_kafka_records(
        reader.load(subscribe=topic_name, startingOffsets="earliest")
    )


def to_messages(df: DataFrame, sent_at: Column, key_cols: list[str]) -> DataFrame:
    """Encode each row's `line` as a UTF-8 message, hashing `key_cols` into a deterministic ID."""
    return df.withColumns(
        {
            "message_id": xxhash64(*key_cols),
            "arrival_ts": sent_at,
            "payload": col("line").cast("binary"),
        }
    )


def publish(
    messages: DataFrame,
    topic: str,
    label: str | None = None,
    schema: str = schemas.MESSAGES,
) -> None:
    """Publish messages to a topic. A wider `schema` stores extra attributes with each payload.

    Directory writes are idempotent per label, so retries create no duplicates. Kafka delivery is
    at-least-once.
    """
    if is_kafka(topic):
        kafka_options, topic_name = _parse_kafka_address(topic)
        records = messages.select(col("payload").alias("value"))
        records.write.format("kafka").options(**kafka_options).save(topic=topic_name)
    else:
        Table(messages.sparkSession, topic, schema).append(messages, label)


def read_published_messages(
    spark: SparkSession, topic: str, schema: str = schemas.MESSAGES
) -> DataFrame:
    """Batch-read a topic directory. Return no rows for a missing directory or a Kafka topic."""
    if is_kafka(topic) or not files.exists(spark, topic):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(topic, recursiveFileLookup=True)
