"""Individual pipeline steps exposed as batch queries for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, get, isnull, when

from wattloom.functions.text import parse_time
from wattloom.operators import averages, catalog, history, messages, panes, wide
from wattloom.operators.averages import DEFAULT_WINDOW, HOURLY, Windows
from wattloom.sources.dataset import Dataset
from wattloom.sources.workspace import materialize


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message payload to text, or to null if it is not valid UTF-8."""
    raw_messages = Dataset(spark, data_dir).table("meter_messages")
    return messages.decode_messages(raw_messages).drop("payload")


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's raw timestamp string and its parsed value, which is null if invalid."""
    time_text = get("fields", 0)
    return messages.split_fields(Dataset(spark, data_dir).messages()).select(
        "message_id",
        time_text.alias("time_text"),
        parse_time(time_text).alias("reading_ts"),
    )


def attach_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stored reading to its building's layout, as a comma-separated list of meters."""
    dataset = Dataset(spark, data_dir)
    enriched = catalog.attach_layout(dataset.readings(), dataset.layouts())
    return enriched.select(
        "building_id", "reading_ts", array_join("meters", ",").alias("meters")
    )


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into building, timestamp and main-meter value, or a rejection `reason`."""
    dataset = Dataset(spark, data_dir)
    parsed = messages.parse_readings(dataset.messages(), dataset.layouts())
    reading_cols = ("building_id", "reading_ts", "gen")
    return parsed.select(
        "message_id",
        "reason",
        *(when(isnull("reason"), col(c)).alias(c) for c in reading_cols)
    )


def main_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored main-meter values used in averages, truncated to integer watt-hours."""
    readings = averages.valid_main_meter_readings(Dataset(spark, data_dir).readings())
    return readings.select("building_id", "reading_ts", "gen")


def mean_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's main-meter mean over the entire topic."""
    dataset = Dataset(spark, data_dir)
    readings = messages.valid_readings(dataset.messages(), dataset.layouts())
    return averages.mean_by_building(averages.valid_main_meter_readings(readings))


def count_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored readings per building and one-hour sliding window."""
    readings = Dataset(spark, data_dir).readings()
    return averages.count_by_building(readings, HOURLY.over("reading_ts"))


def sliding_mean(
    spark: SparkSession, data_dir: str, size: int = DEFAULT_WINDOW
) -> DataFrame:
    """Average the stored readings over sliding event-time windows of `size` seconds."""
    return averages.windowed_mean(Dataset(spark, data_dir).readings(), Windows(size))


def arrival_time_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly sliding means of the stored readings by arrival time, as the main job does."""
    return averages.windowed_mean(
        Dataset(spark, data_dir).readings(), HOURLY, "arrival_ts"
    )


def encode_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the means topic in canonical format, with UTC window starts and normalized IDs."""
    means = messages.valid_means(Dataset(spark, data_dir).messages("mean_messages"))
    return messages.encode_averages(means).select("message_id", "line")


def average_rows(
    spark: SparkSession, data_dir: str, rounding: str = "half_even"
) -> DataFrame:
    """Convert the means topic to rows of the averages table using the given rounding mode."""
    means = messages.valid_means(Dataset(spark, data_dir).messages("mean_messages"))
    return averages.average_rows(means, rounding)


def tumbling_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the early, on-time and late panes that streaming the stored readings would emit."""
    return panes.tumbling_panes(Dataset(spark, data_dir).tagged("meter_readings"))


def first_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest timestamp across all archives."""
    lines = wide.normalize_archive(Dataset(spark, data_dir).archives())
    return history.first_observation(wide.valid_data_lines(lines))


def normalize_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert export lines to CSV with short column names; rejects stay as is, with a `reason`."""
    lines = wide.to_archive_lines(
        wide.normalize_export(Dataset(spark, data_dir).exports())
    )
    return lines.selectExpr("file_id AS export_id", "line_no", "line_text", "reason")


def sort_chronologically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid export line a row number (`place`) in timestamp order across all files."""
    lines = wide.valid_data_lines(
        wide.normalize_export(Dataset(spark, data_dir).exports())
    )
    line_times = lines.selectExpr("file_id AS export_id", "line_no", "reading_ts")
    return history.sort_chronologically(
        materialize(line_times, "line-times"), "export_id", "line_no"
    )


def derive_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the catalog from the exports alone, with a comma-separated meter list per building."""
    layouts = catalog.combine_file_layouts(
        wide.export_layouts(Dataset(spark, data_dir).exports())
    )
    return layouts.withColumn("meters", array_join("meters", ","))


def split_by_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each export line into one message per building, keeping the original timestamp."""
    readings = wide.split_by_building(
        wide.normalize_export(Dataset(spark, data_dir).exports())
    )
    lines = messages.encode_cells(readings)
    return lines.selectExpr("file_id AS export_id", "line_no", "building_id", "line")
